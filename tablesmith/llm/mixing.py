"""Mixing a corpus so that each source gets its share of the words.

The documents of a source form one long row of words, in an order drawn by hash,
which is cut into blocks of equal length. A source is taken pass by pass: every full
pass takes all of its blocks, the last one only as many as the target asks for, each
pass in an order of its own. Which shard gets how many blocks of which source is
settled before any document moves: the takes of all sources are split between two
halves of the shards, and again within each half, down to single shards. Each split
draws from a multivariate hypergeometric distribution, as if all takes had been
shuffled together, yet only counts are handled and every quota is met exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MOST_PASSES = 3
BUCKET_DOCUMENTS = 10_000
STRIDE = 2_147_483_579  # a prime beyond the number of blocks, so that multiples of it visit every block once


def with_sizes(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns to ``keep`` with ``doc_id``, ``source`` and ``size``, the number of words in ``text`` (null: 0)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", *keep, size.alias("size"))


def source_targets(sized: DataFrame) -> DataFrame:
    """How many words should each source give to a mixture as large as the corpus?

    Sources in the order of their names (null last) weigh 1, 2, 3, 1, 2, 3 and so on. A target
    stops at three times the source's size, and the others share the excess by weight.
    Returns ``source_no`` (from 0), ``source``, ``documents``, ``source_size`` and ``target``.
    Only this table of one row for each source passes through a single task.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    most = (MOST_PASSES * F.col("source_size")).alias("most")
    sources = (sources.withColumn("source_no", F.row_number().over(by_name).cast("long") - 1)
               .withColumn("weight", F.col("source_no") % 3 + 1).withColumn("most", most))
    # With the sources in the order in which they reach their limits, the words left by the first
    # k of them give each unit of weight of the others a share; the largest such share is the level.
    limited = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda name: F.coalesce(F.sum(name).over(limited), F.lit(0))
    share = (F.sum("source_size").over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight"))
    return (sources.withColumn("share", share).withColumn("level", F.max("share").over(everything))
            .select("source_no", "source", "documents", "source_size",
                    F.least(F.col("weight") * F.col("level"), F.col("most").cast("double")).alias("target")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` the value under a name, so that its expression is evaluated and planned once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _log_factorial(x: Column) -> Column:
    stirling = x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(x > 20, stirling).otherwise(F.log(F.factorial(F.least(x, F.lit(20)).cast("int"))))


def hypergeometric(marked: Column, everything: Column, drawn: Column, chance: Column) -> Column:
    """How many of the ``marked`` are among those ``drawn`` from ``everything``, for a ``chance`` from 0 to 1.

    The probabilities of the counts, from the likeliest outwards, are taken off
    ``chance`` until it is used up. Beyond ten standard deviations nothing is left to take.
    """
    names = F.struct(marked.alias("marked"), (everything - marked).alias("others"), drawn.alias("drawn"), chance.alias("chance"))
    return _bound(names, lambda given: _bound(_likeliest(given), lambda top: _count_at(given, top)))


def _likeliest(given: Column) -> Column:
    marked, others, drawn = given["marked"], given["others"], given["drawn"]
    low, high = F.greatest(F.lit(0).cast("long"), drawn - others), F.least(drawn, marked)
    mode = F.floor((drawn + 1) * ((marked + 1) / (marked + others + 2)))
    return F.struct(low.alias("low"), high.alias("high"), F.greatest(low, F.least(high, mode)).alias("count"))


def _probability(given: Column, count: Column) -> Column:
    marked, others, drawn = given["marked"], given["others"], given["drawn"]
    total = lambda values: F.aggregate(F.array(*[x.cast("double") for x in values]), F.lit(0.0), lambda out, x: out + _log_factorial(x))
    return F.exp(total([marked, others, drawn, marked + others - drawn])
                 - total([count, marked - count, drawn - count, others - drawn + count, marked + others]))


def _count_at(given: Column, top: Column) -> Column:
    marked, others, drawn, low, high = given["marked"], given["others"], given["drawn"], top["low"], top["high"]
    share = marked / F.greatest(marked + others, F.lit(1))
    steps = F.least(high - low, F.ceil(10 * F.sqrt(drawn * share * (1 - share)) + 10))

    def step(state: Column, _: Column) -> Column:
        # One count further up and one further down; a count beyond the possible ones has probability 0.
        up, down, left = state["up"], state["down"], state["left"]
        p_up = state["p_up"] * ((marked - up) / (up + 1)) * ((drawn - up) / (others - drawn + up + 1))
        p_down = state["p_down"] * (down / (marked - down + 1)) * ((others - drawn + down) / (drawn - down + 1))
        return _bound(F.struct(F.when(up < high, p_up).otherwise(0.0).alias("up"), F.when(down > low, p_down).otherwise(0.0).alias("down")),
                      lambda p: F.struct(
                          F.least(up + 1, high).alias("up"), F.greatest(down - 1, low).alias("down"),
                          p["up"].alias("p_up"), p["down"].alias("p_down"), (left - p["up"] - p["down"]).alias("left"),
                          F.when(left < 0, state["found"]).when(left < p["up"], up + 1)
                          .when(left < p["up"] + p["down"], down - 1).otherwise(state["found"]).alias("found")))

    start = _bound(_probability(given, top["count"]), lambda p: F.struct(
        top["count"].alias("up"), top["count"].alias("down"), p.alias("p_up"), p.alias("p_down"),
        (given["chance"] - p).alias("left"), top["count"].alias("found")))
    walked = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(steps, F.lit(1))), start, step)["found"]
    return F.when(high > low, walked).otherwise(low)


def _halves(seed: int) -> tuple[Column, Column]:
    """What the lower half of a node's shards takes of every source (``left``), and from that both halves as nodes."""
    half = F.floor(F.col("shards") / 2).cast("long")
    takes = F.aggregate("sources", F.lit(0).cast("long"), lambda total, own: total + own["takes"])
    to_left = F.floor(takes * (half / F.col("shards"))).cast("long")

    def draw(state: Column, own: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), "shard", "shards", own["source_no"]), F.lit(1 << 52)) / float(1 << 52)
        left = hypergeometric(own["takes"], state["takes"], state["to_left"], chance)
        return F.struct((state["takes"] - own["takes"]).alias("takes"), (state["to_left"] - left).alias("to_left"),
                        F.concat(state["left"], F.array(left)).alias("left"))

    start = F.struct(takes.alias("takes"), to_left.alias("to_left"), F.array().cast("array<bigint>").alias("left"))
    left = F.aggregate("sources", start, draw)["left"]
    part = lambda first, count: lambda own, taken: F.struct(own["source_no"].alias("source_no"), first(own, taken).alias("first"),
                                                            count(own, taken).alias("takes"))
    some = lambda sources: F.filter(sources, lambda own: own["takes"] > 0)
    lower = some(F.zip_with("sources", "left", part(lambda own, taken: own["first"], lambda own, taken: taken)))
    upper = some(F.zip_with("sources", "left", part(lambda own, taken: own["first"] + taken, lambda own, taken: own["takes"] - taken)))
    node = lambda shard, shards, sources: F.struct(shard.alias("shard"), shards.alias("shards"), sources.alias("sources"))
    halves = F.array(node(F.col("shard"), half, lower), node(F.col("shard") + half, F.col("shards") - half, upper))
    whole = F.array(node(F.col("shard"), F.col("shards"), F.col("sources")))
    return left, F.when(F.col("shards") > 1, halves).otherwise(whole)


def shard_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal every source's takes (``source_no``, ``takes``) to ``shards`` as a common shuffle would.

    Returns ``shard``, ``source_no``, ``first`` and ``takes``: the shard gets the takes of
    that source from number ``first`` on. The numbers of takes in any two shards differ by
    one at most for each split above them.
    """
    own = F.struct("source_no", F.lit(0).cast("long").alias("first"), F.col("takes").cast("long").alias("takes"))
    nodes = quotas.where(F.col("takes") > 0).agg(F.sort_array(F.collect_list(own)).alias("sources")).select(
        F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shards"), "sources")
    left, halves = _halves(seed)
    for _ in range((shards - 1).bit_length()):
        # Written at each level: as one plan, the draws of all levels would be copied into each other.
        nodes = nodes.withColumn("left", left).select(F.inline(halves)).repartition("shard").checkpoint()
    return nodes.select("shard", F.inline("sources"))


def place_documents(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add to every document its source's row and ``start``, its place in the source's row of words.

    The order is drawn by hash. Running totals are taken within buckets of about 10,000
    documents and over the buckets, so no source has to fit into one task.
    """
    joined = (sized.join(targets.withColumnRenamed("source", "own_source"), F.col("source").eqNullSafe(F.col("own_source")))
              .drop("own_source"))
    order = F.xxhash64(F.lit(seed), "doc_id")
    bucketed = joined.withColumn("bucket", F.pmod(order, F.ceil(F.col("documents") / BUCKET_DOCUMENTS)))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = bucketed.groupBy("source_no", "bucket").agg(F.sum("size").alias("size"))
    totals = totals.select("source_no", "bucket", before(Window.partitionBy("source_no").orderBy("bucket")).alias("bucket_start"))
    inside = before(Window.partitionBy("source_no", "bucket").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size"))
    return (bucketed.withColumn("inside", inside).join(totals, ["source_no", "bucket"])
            .withColumn("start", F.col("bucket_start") + F.col("inside")).drop("bucket", "bucket_start", "inside", "documents"))


def mix_sources(placed: DataFrame, targets: DataFrame, block_words: int = 4096, shard_words: int = 1 << 24, seed: int = 0) -> DataFrame:
    """Draw the mixture from documents that ``place_documents`` has placed.

    Returns a row for each piece of a document that a shard takes: ``shard``, the columns of
    ``placed``, ``first_word`` (from 0) and ``words``, the part of the document, and ``mix_order``,
    the order within the shard. Every source gives exactly its target, rounded to a word, and no word
    is taken more than three times. Documents are cut where a block ends. Documents without words are not taken.
    """
    size, quota = F.col("source_size"), F.least(F.round("target").cast("long"), MOST_PASSES * F.col("source_size"))
    some = targets.where(size > 0)
    blocks = F.ceil(size / block_words)
    full = F.floor(quota / size)
    takes = (full * blocks + F.ceil((quota - full * size) / block_words)).cast("long")
    total = some.agg(F.sum(quota)).first()[0] or 0
    quotas = shard_quotas(some.select("source_no", takes.alias("takes")), max(1, math.ceil(total / shard_words)), seed)
    dealt = quotas.select("source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("takes") - 1)).alias("take"))

    # All blocks but the last, which may be short, change places; it ends every pass.
    moving = F.greatest(blocks - 1, F.lit(1))
    shift = F.pmod(F.xxhash64(F.lit(seed), "source_no", "pass"), moving)
    place = F.when(F.col("block") == blocks - 1, blocks - 1).otherwise(F.pmod(F.col("block") * STRIDE + shift, moving))
    block_start = F.col("block") * block_words
    block_end = F.when(F.col("take") == takes - 1, block_start + quota - full * size - (takes - 1 - full * blocks) * block_words)
    whole_end = F.least(block_start + block_words, size)
    last_is_cut = quota > full * size
    end = F.least(F.col("start") + F.col("size"), F.when(last_is_cut, F.coalesce(block_end, whole_end)).otherwise(whole_end))
    begin = F.greatest(F.col("start"), block_start)
    pieces = (placed.where(F.col("size") > 0)
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                        F.floor((F.col("start") + F.col("size") - 1) / block_words))))
              .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.least(full, F.lit(MOST_PASSES - 1)))))
              .withColumn("take", F.col("pass") * blocks + place).where(F.col("take") < takes)
              .withColumns({"first_word": begin - F.col("start"), "words": end - begin}).where(F.col("words") > 0))
    order = F.xxhash64(F.lit(seed), "source_no", "take", "start")
    return (pieces.join(dealt, ["source_no", "take"]).withColumn("mix_order", order)
            .select("shard", "mix_order", *placed.columns, "first_word", "words"))


def piece_text() -> Column:
    """The words of a piece with the white space before each; a whole document keeps its text as it is."""
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, (F.col("first_word") + 1).cast("int"), F.col("words").cast("int")), ""))
