"""Mixing sources: exact targets, whole coverage and the distribution of the shards' quotas."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablesmith.llm import mixing


def targets_by_rounds(sizes):
    """Share all words by weight; cap what is above three times its size; share the rest again."""
    names = sorted((name for name in sizes if name is not None), key=str.encode) + [None] * (None in sizes)
    weight = {name: at % 3 + 1 for at, name in enumerate(names)}
    capped = {}
    while True:
        level = (sum(sizes.values()) - sum(capped.values())) / max(1, sum(w for name, w in weight.items() if name not in capped))
        above = {name: 3 * sizes[name] for name, w in weight.items() if name not in capped and w * level > 3 * sizes[name]}
        if not above:
            return {name: capped.get(name, w * level) for name, w in weight.items()}
        capped |= above


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts; the source "big" holds most words, one document is very long.
    rows = [(at, ["big", "a", "b", "c", None, "ß"][min(at % 17, 5)] if at % 3 else "big", "w " * (at * 7919 % 90)) for at in range(400)]
    rows += [(1000, "big", "long  text\n" * 9000), (1001, "a", None), (1002, "empty", " \t"), (7, "big", rows[7][2]), (7, "big", rows[7][2])]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)


def mixed(documents, **settings):
    sized = mixing.with_sizes(documents, "text")
    targets = mixing.source_targets(sized).checkpoint()
    placed = mixing.place_documents(sized, targets)
    return placed.collect(), mixing.mix_sources(placed, targets, **settings).withColumn("piece", mixing.piece_text()).collect()


def test_every_source_gives_its_target_and_pieces_hold_their_words(documents):
    placed, pieces = mixed(documents, block_words=64, shard_words=5000)
    sizes = defaultdict(int)
    for row in placed:
        sizes[row.source] += row.size
    wanted = targets_by_rounds(sizes)
    taken, by_word = Counter(), Counter()
    for row in pieces:
        taken[row.source] += row.words
        by_word.update((row.source, row.start + word) for word in range(row.first_word, row.first_word + row.words))
        assert re.findall(r"\S+", row.piece) == re.findall(r"\S+", row.text)[row.first_word:row.first_word + row.words]
    for row in placed:
        assert row.target == pytest.approx(wanted[row.source])
        assert taken[row.source] == round(row.target) or abs(taken[row.source] - row.target) <= 0.5
    assert len(placed) == documents.count() and max(by_word.values()) <= 3
    for name, size in sizes.items():
        passes = {by_word[name, word] for word in range(size)}
        assert not passes or max(passes) - min(passes) <= 1
    shards = Counter()
    for row in pieces:
        shards[row.shard] += row.words
    assert len(shards) == math.ceil(sum(taken.values()) / 5000)
    assert max(shards.values()) < 5000 * 1.3


def test_reruns_and_other_partitions_agree(documents):
    rows = lambda df: sorted((r.shard, r.mix_order, r.doc_id, r.first_word, r.words) for r in mixed(df, block_words=64, shard_words=5000)[1])
    assert rows(documents) == rows(documents.repartition(3))


@pytest.mark.parametrize("marked, everything, drawn", [(5, 12, 6), (1, 40, 1), (30, 35, 20), (400, 1000, 300), (0, 9, 4), (9, 9, 4)])
def test_drawn_counts_are_hypergeometric(spark, marked, everything, drawn):
    chances = 20_000
    long = lambda value: F.lit(value).cast("long")
    drawn_counts = spark.range(chances).select(
        mixing.hypergeometric(long(marked), long(everything), long(drawn), (F.col("id") + 0.5) / chances).alias("k"))
    found = {row.k: row["count"] / chances for row in drawn_counts.groupBy("k").count().collect()}
    exact = {k: math.comb(marked, k) * math.comb(everything - marked, drawn - k) / math.comb(everything, drawn)
             for k in range(max(0, drawn - everything + marked), min(drawn, marked) + 1)}
    assert set(found) <= set(exact)
    assert all(abs(found.get(k, 0) - p) < 2 / chances + 1e-6 for k, p in exact.items())


def test_quotas_are_dealt_whole(spark):
    quotas = spark.createDataFrame([(0, 1000), (1, 1), (2, 0), (3, 77)], "source_no long, takes long")
    rows = mixing.shard_quotas(quotas, 13).collect()
    for source, takes in ((0, 1000), (1, 1), (3, 77)):
        assert sorted(at for r in rows if r.source_no == source for at in range(r.first, r.first + r.takes)) == list(range(takes))
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.takes
    assert len(loads) == 13 and max(loads.values()) - min(loads.values()) <= 4


def test_no_documents(spark):
    placed, pieces = mixed(spark.createDataFrame([], "doc_id long, source string, text string, size int"))
    assert placed == pieces == []
