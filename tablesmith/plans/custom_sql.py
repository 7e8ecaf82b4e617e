"""Materializing a user's SELECT statement as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablesmith.sources.tables import TableStore


def materialize_sql(store: TableStore, query: str, tables: list[str], target: str) -> DataFrame:
    """Run a Spark SQL SELECT over the named tables and replace ``target`` with it.

    Each table is exposed to the statement as a temporary view under its own
    name, in a session of its own, so the caller's views stay as they are. The
    statement runs as a subquery, where Spark accepts nothing but a query.
    """
    stripped = query.lstrip().lower()
    if not (stripped.startswith("select") or stripped.startswith("with")):
        raise ValueError("only SELECT statements can be materialized")
    own = TableStore(store.spark.newSession(), store.read_dirs, store.write_dir)
    for name in tables:
        own.read(name).createOrReplaceTempView(name)
    path = own.replace(own.spark.sql(f"SELECT * FROM (\n{query}\n)"), target)
    return store.spark.read.parquet(path)
