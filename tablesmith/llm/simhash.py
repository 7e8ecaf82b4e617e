"""Near-duplicate texts by SimHash fingerprints within a few bits of each other.

Pairs are found by covering: a code's words serve as anchors, and every
bit string lies within the code's covering radius of an anchor. Two strings that
differ in at most t bits therefore share an anchor if one is filed under its
nearest anchor and the other under all anchors within radius plus t.

Fingerprints have 64 bits. With at most ``max_bits`` differences, one of three
segments of the fingerprint has at most ``max_bits // 3``, so each segment is
covered on its own, by the perfect binary Golay code (23 bits, 4096 words,
covering radius 3). Copies are reduced to their fingerprint before any pair is
looked at, and pairs are reduced to links that keep the groups connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.components import connected_components
from tablesmith.llm.groups import CELL, join_labels, spread_groups, whole_groups

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
GOLAY_BITS, GOLAY_CHECKS, GOLAY_RADIUS = 23, 11, 3
BLOCK_ROWS = 20_000
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: bit i is set if more than half of the shingles' hashes have it.

    Words are separated by ASCII white space and compared without ASCII case. A
    text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array((fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "bits"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(score, "doc_id long, bits long"))


@cache
def _corrections() -> np.ndarray:
    """By syndrome, the up to three bits that lead to the nearest Golay code word."""
    table = np.zeros(1 << GOLAY_CHECKS, np.int64)
    for weight in range(1, GOLAY_RADIUS + 1):
        errors = np.array([sum(1 << i for i in c) for c in combinations(range(GOLAY_BITS), weight)])
        table[_syndromes(errors)] = errors
    return table


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of the words on division by the generator polynomial."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
        rest ^= (rest >> bit & 1) * (GOLAY_GENERATOR << bit - GOLAY_CHECKS)
    return rest


def anchors(words: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest anchor of every word, and a matrix with all anchors within the covering radius plus ``extra``.

    An anchor that near is the nearest one of some word at most ``extra`` bits away.
    """
    near = words ^ _corrections()[_syndromes(words)]
    around = [words ^ sum(1 << i for i in c) for n in range(extra + 1) for c in combinations(range(GOLAY_BITS), n)]
    return near, np.stack([w ^ _corrections()[_syndromes(w)] for w in around], axis=1)


def _filed(frames: Iterator[pd.DataFrame], extra: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        bits = frame["bits"].to_numpy(np.int64)
        for number, (first, length) in enumerate(SEGMENTS):
            near, reached = anchors(bits >> first & (1 << length) - 1, extra)
            reached.sort(axis=1)
            fresh = np.ones(reached.shape, bool)
            fresh[:, 1:] = reached[:, 1:] != reached[:, :-1]
            row, column = np.nonzero(fresh)
            anchor = reached[row, column]
            yield pd.DataFrame({"key": anchor << 2 | number, "node": frame["node"].to_numpy()[row],
                                "bits": bits[row], "own": anchor == near[row]})


def _linked(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links that connect, in every cell, what lies within ``max_bits`` of each other."""
    a, b = [], []
    for cell in whole_groups(frames, CELL):
        cell = cell.sort_values("node")
        node, block = cell["node"].to_numpy(), cell["block"].to_numpy()
        bits, own = cell["bits"].to_numpy(np.int64).view(np.uint64), np.flatnonzero(cell["own"])
        labels, apart = np.arange(len(cell)), cell["row_block"].iat[0] != cell["col_block"].iat[0]
        step = max(1, 4_000_000 // len(cell))
        for at in range(0, len(own), step):
            rows = own[at:at + step]
            near = np.bitwise_count(bits[rows, None] ^ bits) <= max_bits
            if apart:
                near &= block[rows, None] != block
            i, j = np.nonzero(near)
            labels = join_labels(labels, rows[i], j)
        moved = np.flatnonzero(labels != np.arange(len(cell)))
        a.append(node[moved])
        b.append(node[labels[moved]])
    if a:
        yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns, for
    every row, ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of its group. Null and empty texts share fingerprint zero and
    so form a group. Repeated rows give repeated results. A row without ``doc_id``
    belongs to its group but cannot name it; a group of such rows has a null id.
    """
    if not 0 <= max_bits < 9:
        raise ValueError("max_bits must be between 0 and 8")
    marked = fingerprints(documents, shingle_words).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    filed = (nodes.where(F.col("node").isNotNull())
             .mapInPandas(lambda frames: _filed(frames, max_bits // len(SEGMENTS)),
                          "key long, node long, bits long, own boolean"))
    links = (spread_groups(filed, "node", BLOCK_ROWS)
             .mapInPandas(lambda frames: _linked(frames, max_bits), "a long, b long"))
    groups = (nodes.join(connected_components(links), "node", "left")
              .select("bits", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(groups, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
