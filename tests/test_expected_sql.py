"""Every ready-made query with a expected-result statement equals it, on the regular
data and on the folder of odd rows (NULLs, repeated rows, repeated keys)."""

import os

import pytest

from tablesmith.plans import standard
from tablesmith.plans.expected_sql import expected_queries
from tablesmith.streaming import jobs as stream_jobs
from tests.compare import diff_results, duckdb_rows

SQL = expected_queries()


def _query(name):
    if hasattr(standard, name):
        return getattr(standard, name)
    if name == "stream_order_upsert":
        return stream_jobs.stream_order_upsert_table
    return getattr(stream_jobs, name)


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, data_root, name):
    for folder in _folders(data_root):
        df = _query(name)(spark, folder)
        rows = [tuple(r) for r in df.collect()]
        cols, expected = duckdb_rows(folder, SQL[name])
        problem = diff_results(df.columns, rows, cols, expected)
        assert problem is None, f"{name} on {folder}: {problem}"
