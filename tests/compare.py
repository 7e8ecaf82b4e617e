"""Comparing a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

WORKLOAD_TABLES = ["customer_records", "product_catalog", "raw_orders", "check_rules",
                   "check_results", "result_deliveries", "cleaning_jobs", "job_runs", "profile_store"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in WORKLOAD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff_results(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> str | None:
    """None when the results are equal as multisets of rows, else a description."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in duckdb: {only_b}"


def rows_of(df) -> list[str]:
    """The rows of a DataFrame as a sorted list, for order-free equality."""
    return sorted(repr(tuple(r)) for r in df.collect())
