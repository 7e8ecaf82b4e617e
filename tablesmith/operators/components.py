"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def links_by_shared_key(rows: DataFrame, node: str, key: str) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes with an equal, non-null ``key``, one for each node at most twice.

    The rows of a key are dealt to as many groups as there are shuffle partitions.
    Within each group all nodes link to its smallest one, and these link to the
    smallest of all. A key shared by very many nodes thus fills no single task.
    """
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.where(F.col(key).isNotNull() & F.col(node).isNotNull()).select(F.col(node).alias("a"), F.col(key).alias("key"))
             .distinct().withColumn("part", F.pmod(F.xxhash64("a"), F.lit(groups))))
    own = dealt.withColumn("b", F.min("a").over(Window.partitionBy("key", "part")))
    heads = (own.where(F.col("a") == F.col("b")).select("key", "a")
             .withColumn("b", F.min("a").over(Window.partitionBy("key"))))
    return own.select("a", "b").unionByName(heads.select("a", "b")).where(F.col("a") != F.col("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: long) with the smallest node it can reach.

    Returns ``node`` and ``component``; nodes without a link are not listed, and
    links with a null end are ignored. Alternates two steps until nothing moves:
    every node passes its smallest neighbour to its larger neighbours, then to its
    smaller ones. Each round is written under the shared checkpoint folder, so a
    lost executor costs no more than the current round.
    """
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.where(F.col("b") > F.col("a")).join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b")))
                 .where(F.col("a") != F.col("b")).distinct().checkpoint())
        # Of exact integer sums over the links: they repeat only when a round moved nothing.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        state = now
