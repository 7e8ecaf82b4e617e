"""Phrase counts and scores against a brute-force version."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablesmith.llm.collocations import PAIR_BITS, count_phrases, pair_counts, phrase_collocations, window_runs


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered)]


def brute_force(rows, least, top):
    rows = [(text, "und" if lang is None else lang) for text, lang in rows]
    found, languages = [], {lang for _, lang in rows}
    for language in languages:
        counts, n = Counter(), 0
        for text, lang in rows:
            for words in words_of(text) if lang == language else ():
                n += len(words)
                counts.update(tuple(words[at:at + size]) for at in range(len(words)) for size in range(1, 6)
                              if at + size <= len(words))
        ranked = []
        for phrase, a in counts.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(longer) > len(phrase) and b >= a and b >= least
                   and any(longer[at:at + len(phrase)] == phrase for at in range(len(longer))) for longer, b in counts.items()):
                continue
            score, _, l, r = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                                 for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(language, at, phrase.decode(), -a, l, r, n, -score)
                  for at, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "a\0", "a", "\1", "é", "city", "É"]
    # Made-up texts, some with control characters inside words.
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ","])
                     for _ in range(rng.choice([0, 3, 20, 60]))), rng.choice(["en", "en", "en", "fr", None, ""])) for _ in range(120)]
    return rows + [(None, "en"), ("", None), (" \t . ", "fr"), ("new york city hall " * 400, "en"), ("new york", None)] * 2


@pytest.mark.parametrize("top", [5, 1000])
def test_collocations_match_brute_force(spark, texts, top):
    documents = spark.createDataFrame(texts, "text string, lang string").repartition(7)
    found = phrase_collocations(documents, least=4, top=top).collect()
    assert sorted(tuple(row) for row in found) == brute_force(texts, 4, top)


def test_spilled_runs_add_up_to_the_same_counts(spark, texts):
    documents = spark.createDataFrame(texts, "text string, lang string").repartition(3)
    whole = {tuple(row) for row in count_phrases(documents, 3).collect()}
    assert len(whole) > 100
    assert {tuple(row) for row in count_phrases(documents, 3, trie_entries=60).collect()} == whole


def test_only_words_in_frequent_pairs_open_windows():
    texts = [b"new york " + b" ".join(b"w%d" % (at * 50 + i) for i in range(50)) for at in range(40)]
    batch = pa.record_batch([[b"en"] * 40, texts], names=["language", "text"])
    pairs = pa.Table.from_batches(pair_counts([batch])).to_pandas()
    assert pairs["occurrences"].sum() == 40 * 51
    table = np.zeros(PAIR_BITS // 8, np.uint8)
    for place in pairs["pair"][pairs["occurrences"] >= 40] & PAIR_BITS - 1:
        table[place >> 3] |= 1 << (place & 7)
    phrases = [phrase for run in window_runs([batch], 10_000, table) for phrase in run["phrase"].to_pylist()]
    assert [phrase for phrase in phrases if phrase.count("\0") > 1] == ["en\0new\0york"]
    assert len(phrases) == 40 * 50 + 2


def test_no_documents_have_no_phrases(spark):
    assert phrase_collocations(spark.createDataFrame([], "text string, lang string, phrase int")).count() == 0
