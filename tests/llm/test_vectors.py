"""Vector search and near-duplicate vectors, against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.llm import nearest, vector_dedup

SCHEMA = "vec_id long, embedding array<double>, label string, part int, rank int, component string"
BAD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


def table(spark, vectors: list):
    return spark.createDataFrame([(i, v, "x", 1, 2, "c") for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def clustered():
    own = np.random.default_rng(4)
    centres = own.standard_normal((40, 16))
    rows = centres[own.integers(0, 40, 900)] + own.standard_normal((900, 16)) * own.choice([0.05, 0.15, 0.6], (900, 1))
    rows[100:130] = rows[100]
    rows[200] = rows[201] * 1e200
    return rows


def cosines(rows):
    unit = rows / np.abs(rows).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return unit @ unit.T


def test_links_and_groups_are_those_of_all_pairs(spark, clustered, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 50)
    near = cosines(clustered) >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(near))
    for _ in range(len(near)):
        label = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
    found = vector_dedup.vector_near_duplicates(table(spark, clustered.tolist() + BAD)).collect()
    assert len(found) == len(clustered) + len(BAD)
    for r in found:
        links, group = (near[r.vec_id].sum(), label[r.vec_id]) if r.vec_id < len(near) else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (links, group, group == r.vec_id)


def test_search_finds_the_nearest(spark, clustered, monkeypatch):
    monkeypatch.setattr(nearest, "PART_ROWS", 150)
    near = cosines(clustered)
    np.fill_diagonal(near, -9)
    found = nearest.nearest_neighbours(table(spark, clustered.tolist() + BAD), F.col("vec_id") % 10 == 0, k=5).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(near[r.query_id, r.vec_id], abs=1e-12)
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert set(by_query) == set(range(0, 900, 10)) and all(len(v) == 5 for v in by_query.values())
    best = {q: set(np.argsort(-near[q], kind="stable")[:5]) for q in by_query}
    tied = lambda q, v: near[q, v] >= np.sort(near[q])[-5] - 1e-12
    assert sum(v in best[q] or tied(q, v) for q, found in by_query.items() for v in found) >= 0.9 * 450
    assert by_query[100] == [101, 102, 103, 104, 105]  # ties go to the smaller id


def test_few_and_no_vectors(spark):
    assert nearest.nearest_neighbours(table(spark, []), F.lit(True)).collect() == []
    assert vector_dedup.vector_near_duplicates(table(spark, [])).collect() == []
    two = nearest.nearest_neighbours(table(spark, [[1.0, 0.0], [1.0, 1.0]]), F.lit(True)).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in two} == {(0, 1, 1), (1, 1, 0)}
