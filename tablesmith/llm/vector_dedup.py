"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

A vector's signature has a bit for the side of each random hyperplane it is on. Two
vectors at an angle a agree in a bit with probability 1 - a / pi, so near vectors
often share a whole signature. Several tables of signatures make it all but certain
that a pair at the threshold meets once; cosines then decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.components import connected_components
from tablesmith.llm.groups import CELL, join_labels, spread_groups, whole_groups
from tablesmith.llm.vectors import unit_rows, usable

MISSED = 1e-4  # chance that a pair exactly at the threshold shares no bucket
BUCKET_ROWS = 200
BLOCK_ROWS = 10_000


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a signature, so that buckets stay small, and tables, so that the chance to miss a pair stays the same."""
    bits = min(30, max(4, round(math.log2(max(1, vectors) / BUCKET_ROWS))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISSED) / math.log1p(-together)))


def _signatures(rows: np.ndarray, bits: int, tables: int) -> np.ndarray:
    planes = np.random.default_rng(rows.shape[1]).standard_normal((rows.shape[1], tables * bits))
    above = (rows @ planes > 0).reshape(len(rows), tables, bits)
    return above @ (1 << np.arange(bits, dtype=np.int64))


def _hashed(frames: Iterator[pd.DataFrame], bits: int, tables: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for length, part in frame.groupby(frame["vector"].str.len()):
            for at in range(0, len(part), 500):
                piece = part.iloc[at:at + 500]
                marks = _signatures(unit_rows(piece["vector"]), bits, tables)
                table = np.tile(np.arange(tables), len(piece))
                rows = np.repeat(np.arange(len(piece)), tables)
                yield pd.DataFrame({
                    "key": (int(length) * tables + table) << bits | marks.ravel(), "at_table": table,
                    "node": piece["node"].to_numpy()[rows], "copies": piece["copies"].to_numpy()[rows],
                    "marks": list(marks[rows]), "vector": piece["vector"].to_numpy()[rows]})


def _compared(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """For every vector with links in a cell: a node it is connected to, and the rows it links with for the first time."""
    for cell in whole_groups(frames, CELL):
        if len(cell) < 2:
            continue
        cell = cell.sort_values("node")
        node, block, copies = (cell[c].to_numpy() for c in ("node", "block", "copies"))
        rows, table = unit_rows(cell["vector"]), cell["at_table"].iat[0]
        earlier = np.stack(list(cell["marks"]))[:, :table]
        apart = cell["row_block"].iat[0] != cell["col_block"].iat[0]
        labels, linked = np.arange(len(cell)), np.zeros(len(cell), np.int64)
        step = max(1, 2_000_000 // len(cell))
        for at in range(0, len(cell), step):
            near = rows[at:at + step] @ rows.T >= threshold
            if apart:
                near &= block[at:at + step, None] != block
            i, j = np.nonzero(near)
            i += at
            i, j = i[i != j], j[i != j]
            labels = join_labels(labels, i, j)
            for part in range(0, len(i), 500_000):
                a, b = i[part:part + 500_000], j[part:part + 500_000]
                fresh = ~(earlier[a] == earlier[b]).any(axis=1)
                np.add.at(linked, a[fresh], copies[b[fresh]])
        some = np.flatnonzero((linked > 0) | (labels != np.arange(len(cell))))
        yield pd.DataFrame({"a": node[some], "b": node[labels[some]], "linked": linked[some]})


def vector_near_duplicates(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group what links connect.

    Takes ``vec_id`` (long) and ``embedding``; other columns are ignored. Returns for every
    row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    ``vec_id`` of the group) and ``kept`` (whether that is the row's own). Vectors that are
    null, zero or not finite, and rows without ``vec_id``, link with nothing; so do vectors
    of different lengths. Equal vectors are compared once and counted as often as they occur.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    fine = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    nodes = (rows.where(fine).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
             .select("node", "copies", "vector").checkpoint())
    bits, tables = table_plan(nodes.count(), threshold)
    hashed = nodes.mapInPandas(lambda frames: _hashed(frames, bits, tables),
                               "key long, at_table int, node long, copies long, marks array<long>, vector array<double>")
    found = (spread_groups(hashed, "node", BLOCK_ROWS)
             .mapInPandas(lambda frames: _compared(frames, threshold), "a long, b long, linked long").checkpoint())
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    known = (nodes.join(groups, "node", "left").join(links, "node", "left")
             .select(F.col("vector").alias("same"), F.coalesce("component", "node").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("linked")))
    linked = (rows.where(fine).join(known, F.col("vector") == F.col("same"))
              .select("vec_id", F.col("linked").alias("n_links"), F.col("component").alias("component_id")))
    alone = rows.where(~fine).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
