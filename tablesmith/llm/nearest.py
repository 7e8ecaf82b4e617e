"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a bounded sample is cut into equal parts with few edges
between them, and a small classifier learns which part a vector belongs to. Every
vector of the table is filed under its most probable part; a query looks through
the parts that are most probable for it and ranks what they hold by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm.groups import whole_groups
from tablesmith.llm.vectors import unit_rows, usable

SAMPLE_ROWS = 8_000
PART_ROWS = 2_000
MOST_PARTS = 256
COVERED = 0.98  # share of the sample's neighbours that the chosen number of parts must hold
BLOCK_ROWS = 20_000


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row, by cosine."""
    k = min(k, len(rows) - 1)
    found = np.empty((len(rows), k), np.int64)
    for at in range(0, len(rows), 1000):
        near = rows[at:at + 1000] @ rows.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found[at:at + 1000] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return found


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut a neighbour graph into equal parts (a power of two) by halving it along its slowest mode.

    A few rounds of averaging over neighbours leave the direction in which the graph
    is most loosely connected; cutting at its median gives halves of equal size.
    """
    part = np.zeros(len(graph), np.int64)
    a, b = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    random = np.random.default_rng(0)
    size = 1
    while size < parts:
        inside = part[a] == part[b]
        x, y = a[inside], b[inside]
        degree = 1 + np.bincount(x, minlength=len(graph)) + np.bincount(y, minlength=len(graph))
        value, weight = random.standard_normal(len(graph)), np.bincount(part, degree, size)
        for _ in range(100):
            value = (value + np.bincount(x, value[y], len(graph)) + np.bincount(y, value[x], len(graph))) / degree
            value -= (np.bincount(part, degree * value, size) / weight)[part]
            value /= np.sqrt(np.bincount(part, value * value, size) + 1e-300)[part]
        order = np.lexsort((value, part))
        place = np.empty(len(graph), np.int64)
        place[order] = np.arange(len(graph))
        sizes = np.bincount(part, minlength=size)
        first = np.cumsum(sizes) - sizes
        part = 2 * part + (place - first[part] >= (sizes[part] + 1) // 2)
        size *= 2
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier from vectors to parts, and how many parts a query looks through."""

    weights: np.ndarray
    probes: int

    def ranked(self, rows: np.ndarray) -> np.ndarray:
        """All parts for every row, the most probable first."""
        return np.argsort(-(np.hstack((rows, np.ones((len(rows), 1)))) @ self.weights), axis=1, kind="stable")


def learn_router(sample: np.ndarray, parts: int, k: int) -> Router:
    """Partition the sample's neighbour graph, fit the classifier, and set the number of probes by the sample's neighbours."""
    columns = sample.shape[1] + 1 if len(sample) else 1
    if parts < 2:
        return Router(np.zeros((columns, 1)), 1)
    graph = neighbour_graph(sample, max(10, k))
    wanted = np.eye(parts)[balanced_parts(graph, parts)]
    rows = np.hstack((sample, np.ones((len(sample), 1))))
    weights, first, second = (np.zeros((columns, parts)) for _ in range(3))
    for step in range(1, 301):  # Adam
        score = rows @ weights
        score = np.exp(score - score.max(axis=1, keepdims=True))
        slope = rows.T @ (score / score.sum(axis=1, keepdims=True) - wanted) / len(rows)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.2 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    ranked = Router(weights, 1).ranked(sample)
    place = np.empty_like(ranked)
    np.put_along_axis(place, ranked, np.arange(parts)[None, :], axis=1)
    needed = np.take_along_axis(place, ranked[:, 0][graph], axis=1)
    covered = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(weights, int(np.searchsorted(covered, COVERED)) + 1)


def _search(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for cell in whole_groups(frames, ["part", "row_block", "query_block"]):
        asked, held = cell[cell["asks"]], cell[~cell["asks"]]
        if asked.empty or held.empty:
            continue
        ids, rows, queries = held["vec_id"].to_numpy(), unit_rows(held["vector"]), unit_rows(asked["vector"])
        found = []
        step = max(1, 4_000_000 // len(rows))
        for at in range(0, len(queries), step):
            near = queries[at:at + step] @ rows.T
            own = asked["vec_id"].to_numpy()[at:at + step]
            near[own[:, None] == ids] = -np.inf
            last = min(k, len(rows)) - 1
            least = -np.partition(-near, last, axis=1)[:, last] - 1e-9
            for query, row, vector, bound in zip(own, near, queries[at:at + step], least):
                some = np.flatnonzero((row >= bound) & (row > -np.inf))
                exact = (rows[some] * vector).sum(axis=1)  # equal vectors get equal scores
                best = np.lexsort((ids[some], -exact))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[some][best], "score": exact[best]}))
        if found:
            yield pd.concat(found)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` selects.

    Takes ``vec_id`` (long) and ``embedding``, all of one length; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller ``vec_id``. Vectors that are null, zero or not finite
    take no part, nor do rows without ``vec_id``. Repeated ids count as one query, and
    rows with the query's id are never its neighbours.
    """
    rows = (embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col("embedding").alias("vector")))
    total = rows.count()
    parts = 1
    while parts < MOST_PARTS and total / parts > PART_ROWS:
        parts *= 2
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE_ROWS / max(1, total))
    sample = [r["vector"] for r in drawn.select("vector").limit(2 * SAMPLE_ROWS).collect()] if parts > 1 else []
    parts = parts if len(sample) > 20 * parts else 1
    router = learn_router(unit_rows(sample) if parts > 1 else np.zeros((0, 0)), parts, k)

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                ranked = router.ranked(unit_rows(frame["vector"])) if parts > 1 else np.zeros((len(frame), 1), np.int64)
                yield frame.assign(ranked=list(np.where(frame["asks"].to_numpy()[:, None], ranked, ranked[:, :1])))

    filed = rows.mapInPandas(file, "vec_id long, asks boolean, vector array<double>, ranked array<int>").checkpoint()
    # One row for each part, of which there are at most MOST_PARTS.
    sizes = {r["part"]: r["count"] for r in filed.groupBy(F.col("ranked")[0].alias("part")).count().collect()}
    if not sizes:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    by_part = F.create_map(*[F.lit(x) for part, n in sizes.items() for x in (part, n)])

    def enough(state: Column, part: Column) -> Column:
        """Take parts in order until the set number is looked through and holds plenty of candidates."""
        more = (F.size(state["parts"]) < router.probes) | (state["held"] < 20 * k)
        return F.struct((state["held"] + F.when(more, F.coalesce(by_part[part], F.lit(0))).otherwise(0)).cast("long").alias("held"),
                        F.when(more, F.array_append(state["parts"], part)).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("held"), F.array().cast("array<int>").alias("parts"))
    queries = (filed.where("asks").dropDuplicates(["vec_id"])
               .select("vec_id", "vector", F.explode(F.aggregate("ranked", start, enough)["parts"]).alias("part")))
    asked = {r["part"]: r["count"] for r in queries.groupBy("part").count().collect()}
    blocks = lambda counts: F.coalesce(F.create_map(*[F.lit(x) for part in {*sizes, *asked} for x in (
        part, -(-counts.get(part, 1) // BLOCK_ROWS))])[F.col("part")], F.lit(1))
    own = lambda counts: F.pmod(F.xxhash64("vec_id"), blocks(counts)).cast("int")
    every = lambda counts: F.explode(F.sequence(F.lit(0), (blocks(counts) - 1).cast("int")))
    held = filed.withColumn("part", F.col("ranked")[0]).select(
        "part", "vec_id", "vector", F.lit(False).alias("asks"), own(sizes).alias("row_block"), every(asked).alias("query_block"))
    queries = queries.select("part", "vec_id", "vector", F.lit(True).alias("asks"), own(asked).alias("query_block"),
                             every(sizes).alias("row_block"))
    cell = ["part", "row_block", "query_block"]
    found = (held.unionByName(queries).repartition(*cell).sortWithinPartitions(*cell)
             .mapInPandas(lambda frames: _search(frames, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
