"""Comparing rows inside groups of any size.

Similarity joins gather candidates under a shared key (an anchor, a hash
bucket). ``spread_groups`` cuts groups that are too large for one task into
blocks and deals every pair of blocks to a cell of its own, so that each pair
of rows still meets, and no task has to hold more than two blocks.
``whole_groups`` walks the sorted rows of a task one cell at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["key", "row_block", "col_block"]
BROADCAST_ROWS = 1_000_000


def spread_groups(rows: DataFrame, row_id: str, block_rows: int) -> DataFrame:
    """Deal ``rows``, grouped by the long column ``key``, to cells of bounded size.

    Returns the rows with ``block`` (the row's own block), ``row_block`` and
    ``col_block``, partitioned and sorted by cell. In a cell with equal block
    numbers every pair belongs to the cell; in the others only pairs of rows from
    different blocks do. A group of up to ``block_rows`` rows is a single cell.
    """
    large = (rows.groupBy("key").count().where(F.col("count") > block_rows)
             .select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")).checkpoint())
    found = large.count()
    if found:
        # One row of 12 bytes for each oversized group; beyond the bound Spark shuffles both sides.
        large = F.broadcast(large) if found <= BROADCAST_ROWS else large
        rows = rows.join(large, "key", "left")
        blocks = F.coalesce("blocks", F.lit(1))
        rows = (rows.withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                .withColumn("row_block", F.least("block", "other"))
                .withColumn("col_block", F.greatest("block", "other"))
                .drop("blocks", "other"))
    else:
        zero = F.lit(0)
        rows = rows.withColumns({"block": zero, "row_block": zero, "col_block": zero})
    return rows.repartition(*CELL).sortWithinPartitions(*CELL)


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield one frame for each run of equal ``keys`` in frames sorted by them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = frame[keys].to_numpy()
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(frame)]
        if held and (held[-1][keys].iloc[-1].to_numpy() != values[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        for start, end in zip(starts, starts[1:]):
            if held and start:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(frame.iloc[start:end])
    if held:
        yield pd.concat(held, ignore_index=True)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of linked positions ``a`` and ``b``; a set's label is its smallest position."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels = labels[labels]
