"""Row counts, stored sizes and creation times of tables.

Stored size and creation time come from the file listing and row counts from
Parquet footers, so no data pages are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name and number of rows (repeats and NULL rows included)."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_files(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One row for the table: rows, total file bytes and earliest file time, from the file listing."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.lit(0).cast("long").alias("rows"), F.col("length").alias("size"), F.col("modificationTime").alias("time")))
    rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
    return files.unionByName(rows, allowMissingColumns=True).agg(
        F.lit(name).alias("table_name"), F.sum("rows").alias("row_count"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.min("time").cast("timestamp_ntz").alias("created"))


def table_inventory(spark: SparkSession, tables: dict[str, str], n: int = 20) -> DataFrame:
    """The ``n`` newest tables (by creation, ties by name descending) among
    ``tables`` (name -> Parquet location) with row count, bytes and creation time."""
    parts = [table_files(spark, name, path) for name, path in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("created"), F.desc("table_name")).limit(n)
