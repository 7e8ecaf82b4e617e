"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product of
its letters' vectors, each rotated by the letter's place; a text is the sum of its
trigrams, and so is a language, over its training texts. A text gets the language
whose profile has the largest cosine with it.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
CHARS_AT_ONCE = 1 << 20
TRIGRAMS_AT_ONCE = 4096


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: whether it is a letter, and its lower case where that is one code point."""
    points = range(sys.maxunicode + 1)
    letter = np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in points), bool, len(points))
    lower = np.arange(len(points), dtype=np.int64)
    for c in np.flatnonzero(letter):
        small = chr(c).lower()
        lower[c] = ord(small) if len(small) == 1 else c
    return letter, lower


@cache
def _letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng(point).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of a text (21 bits a letter, gaps between words as one blank) and their counts."""
    letter, lower = _letters()
    found: dict[str, list] = {"grams": [], "counts": []}
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = text[max(0, at - 2):at + CHARS_AT_ONCE]
        points = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        points = np.where(letter[points], lower[points], ord(" "))
        points = np.concatenate(([ord(" ")], points, [ord(" ")]))
        keep = np.ones(len(points), bool)
        keep[1:] = (points[1:] != ord(" ")) | (points[:-1] != ord(" "))
        points = points[keep]
        grams, counts = np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:], return_counts=True)
        found["grams"].append(grams)
        found["counts"].append(counts)
    if not found["grams"]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found["grams"]), np.concatenate(found["counts"])


def text_vector(text: str | None) -> np.ndarray | None:
    """Sum of a text's trigram vectors; None for a text without letters."""
    grams, counts = _trigrams(text or "")
    if not len(grams):
        return None
    total = np.zeros(DIMENSIONS, np.float32)
    points, places = np.unique(np.stack((grams >> 42, grams >> 21 & 0x1FFFFF, grams & 0x1FFFFF)), return_inverse=True)
    table = np.stack([_letter_vector(int(p)) for p in points])
    first, second, third = places.reshape(3, -1)
    first_table, second_table = np.roll(table, 2, axis=1), np.roll(table, 1, axis=1)
    for at in range(0, len(grams), TRIGRAMS_AT_ONCE):
        part = slice(at, at + TRIGRAMS_AT_ONCE)
        bound = first_table[first[part]] * second_table[second[part]]
        bound *= table[third[part]]
        total += counts[part].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn_profiles(labelled: DataFrame, per_language: int = 3000) -> dict[str, np.ndarray]:
    """Bundle labelled texts (``doc_id``, ``text``, ``lang``) into one profile for each language.

    About ``per_language`` texts of each language are used, drawn by a hash of
    their id (all, where there are fewer); the profiles are the model and go to
    the driver, one vector for each label. Rows with a null text or label teach nothing.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                vector = text_vector(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        vectors = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), vectors], ["lang", "vector"])

    places = (drawn.select("text", "lang").mapInArrow(bundle, "lang string, vector array<double>")
              .select("lang", F.posexplode("vector").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    return {lang: rows.sort_values("place")["value"].to_numpy() for lang, rows in places.groupby("lang")}


def predict_language(documents: DataFrame, profiles: dict[str, np.ndarray], *keep: str | Column) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine with that language's profile, 0 to 1) to the columns ``keep``.

    Only ``text`` is looked at. Texts that are null or have no letter get ``und``
    with score 0, and so does every text when there are no profiles. Ties go to the
    label that sorts first. One row comes back for each row, repeated rows included.
    """
    names = sorted(profiles)
    matrix = np.stack([profiles[n] / np.linalg.norm(profiles[n]) for n in names]) if names else None
    kept = documents.select(*keep)
    if {"lang_pred", "score"} & {c.lower() for c in kept.columns}:
        raise ValueError("the columns to keep include lang_pred or score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                vector = text_vector(text) if matrix is not None else None
                norm = 0 if vector is None else np.linalg.norm(vector)
                if not norm:
                    best.append((UNKNOWN, 0.0))
                    continue
                near = matrix @ vector / norm
                at = int(near.argmax())
                best.append((names[at], float(min(1.0, max(0.0, near[at])))))
            found = [pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema)
    return (documents.select(*keep, F.col("text").alias("_text"))
            .mapInArrow(predict, f"{schema}, lang_pred string, score double"))
