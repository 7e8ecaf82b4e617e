"""Packing tokenized documents into training sequences of a fixed length.

A sequence has several capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, as attention is masked at document borders). Pieces are
placed in falling order of size, each into the open sequence that fits it best
under every capacity: by the weighted dot product of what it needs and what is
left, or by the weighted norm of what would remain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.byte_bpe import byte_bpe_encoder

SEPARATOR = 0
GROUP_PIECES = 20_000
SLICE_TEXTS = 200
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence, and the weight of each limit when sequences are compared."""

    tokens: int = 2048
    documents: int | None = None  # None: as many as there are tokens
    attention: int | None = None  # None: the square of the tokens
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    choose_by: str = "norm"  # or "dot"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def cut_pieces(length: int, limit: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all as long as the limit but the first, which takes the rest."""
    first = length % limit or min(length, limit)
    return [(0, first), *((at, limit) for at in range(first, length, limit))]


def tokenized_pieces(documents: DataFrame, tokenizer_json: str, limit: int, with_ids: bool = False) -> DataFrame:
    """Encode whole texts (null: empty), end each with the separator id, and cut those longer than ``limit``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) and, if asked for, the ``ids`` themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_json)
        for batch in batches:
            # A few texts at a time: a whole batch of token ids would take many times its texts' memory.
            for at in range(0, batch.num_rows, SLICE_TEXTS):
                rows, tokens = [], []
                for doc_id, text in zip(*[column.to_pylist() for column in batch.slice(at, SLICE_TEXTS).columns]):
                    ids = np.append(encode(text or ""), SEPARATOR).astype("<u4")
                    tokens += [ids] * with_ids
                    rows += [(doc_id, piece, start, length, zlib.crc32(ids[start:start + length]))
                             for piece, (start, length) in enumerate(cut_pieces(len(ids), limit))]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                if with_ids:  # pieces follow each other without gaps, so their lengths alone cut the row of all ids
                    ends = np.cumsum([0, *[row[3] for row in rows]])
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, PIECES + ", ids array<int>" * with_ids))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, for pieces no longer than the token capacity."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, opened, names = np.empty((1024, 3)), 0, np.empty(1024, np.int64)
    made = 0
    smallest = lengths.min(initial=capacity.tokens)
    for at in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[at], 1.0, float(lengths[at]) ** 2])
        if (need > limits).any():
            raise ValueError(f"a piece of {lengths[at]} tokens is beyond the capacity of an empty sequence")
        fits = np.flatnonzero((left[:opened] >= need).all(axis=1))
        if len(fits):
            if capacity.choose_by == "dot":
                chosen = fits[((left[fits] / limits) @ (weights * need / limits)).argmax()]
            else:
                chosen = fits[(((left[fits] - need) / limits) ** 2 @ weights).argmin()]
        else:
            if opened == len(left):
                left, names = np.concatenate((left, np.empty_like(left))), np.concatenate((names, np.empty_like(names)))
            chosen, opened = opened, opened + 1
            left[chosen], names[chosen], made = limits, made, made + 1
        bins[at], offsets[at] = names[chosen], capacity.tokens - left[chosen, 0]
        left[chosen] -= need
        if left[chosen, 0] < smallest or left[chosen, 1] < 1:  # full: the last open sequence takes its place
            opened -= 1
            left[chosen], names[chosen] = left[opened], names[opened]
    return bins, offsets


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: Capacity = Capacity(),
                   with_ids: bool = False) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into as few sequences as best fit finds.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, the place in the sequence; a
    sequence has no gaps. Null and empty texts are one separator. A repeated row is
    packed again. Groups of about 20,000 pieces are packed apart from each other,
    which leaves at most a few sequences of each group open; their pieces are
    dealt out by a hash, so every group has long and short ones.
    """
    pieces = tokenized_pieces(documents, tokenizer_json, capacity.tokens, with_ids)
    if with_ids:  # packing needs only the lengths; the ids of a whole group would fill a worker's memory
        pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    pieces = pieces.transform(_kept)
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, frame["offset"] = best_fit(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = bins * groups + frame.pop("pack")
        return frame

    schema = f"{PIECES}{', row long' * with_ids}, offset long, sequence_id long"
    packed = (pieces.drop("ids").withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
              .groupBy("pack").applyInPandas(pack, schema))
    packed = packed.join(pieces.select("row", "ids"), "row") if with_ids else packed
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def _kept(pieces: DataFrame) -> DataFrame:
    """Write the pieces to the shared folder: tokenizing costs far more than reading them back."""
    return pieces.checkpoint()
