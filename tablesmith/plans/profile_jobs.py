"""Profiling job: profile a table and replace its rows in the profile store."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.profiling import PROFILE_COLUMNS, PROFILE_SCHEMA, profile_table
from tablesmith.sources.tables import TableNotFound, TableStore


def _fresh_path(store: TableStore, store_table: str) -> str:
    if not store.write_dir:
        raise ValueError("this table store has no write_dir")
    return f"{store.write_dir}/{store_table}_fresh"


def _fresh_profiles(store: TableStore, store_table: str) -> DataFrame:
    """The profiles written through this store, in a folder for each table."""
    try:
        return store.spark.read.schema(PROFILE_SCHEMA).parquet(_fresh_path(store, store_table)).select(*PROFILE_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return store.spark.createDataFrame([], PROFILE_SCHEMA)


def read_profiles(store: TableStore, store_table: str = "profile_store") -> DataFrame:
    """All stored profiles: of tables profiled through this store their own, of others the rows given."""
    fresh = _fresh_profiles(store, store_table)
    try:
        given = store.read(store_table).select(*PROFILE_COLUMNS)
    except TableNotFound:
        return fresh
    return given.join(fresh.select("table_name").distinct(), "table_name", "left_anti").select(*PROFILE_COLUMNS).unionByName(fresh)


def replace_profiles(store: TableStore, profiles: DataFrame, store_table: str = "profile_store") -> None:
    """Replace the stored rows of every table that ``profiles`` names, and keep all other tables' rows.

    Each table has a partition of its own, and Spark replaces those that are written.
    """
    (profiles.select(*PROFILE_COLUMNS).repartition("table_name").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("table_name").parquet(_fresh_path(store, store_table)))


def replace_profile(store: TableStore, profile: DataFrame, table_name: str,
                    store_table: str = "profile_store") -> DataFrame:
    """Replace ``table_name``'s rows in the profile store by ``profile`` and keep
    every other table's rows. Returns the rows stored for the table."""
    replace_profiles(store, profile.withColumn("table_name", F.lit(table_name)), store_table)
    return _fresh_profiles(store, store_table).where(F.col("table_name") == F.lit(table_name))


def profile_table_job(store: TableStore, table_name: str, store_table: str = "profile_store",
                      sample_size: int = 100, seed: int = 17,
                      profiled_at: _dt.datetime | None = None, estimate_distinct: bool = False) -> DataFrame:
    """Profile every column of ``table_name`` (the whole table) and replace that
    table's rows in the profile store, keeping all other tables' rows.
    Returns the rows written for this table."""
    source = store.read(table_name)
    fresh = profile_table(source, table_name, sample_size=sample_size, seed=seed, profiled_at=profiled_at,
                          estimate_distinct=estimate_distinct)
    return replace_profile(store, fresh, table_name, store_table)


def profile_tables_job(store: TableStore, table_names: list[str], store_table: str = "profile_store", sample_size: int = 100,
                       seed: int = 17, profiled_at: _dt.datetime | None = None, estimate_distinct: bool = True) -> DataFrame:
    """Profile all named tables and replace their rows in the profile store in one write.

    Names may be qualified names of catalog tables. Distinct counts are estimated from sketches
    unless told otherwise, so that no column's values are shuffled. Returns the rows written.
    """
    profiled_at = profiled_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    fresh = [profile_table(store.read(name), name, sample_size=sample_size, seed=seed, profiled_at=profiled_at,
                           estimate_distinct=estimate_distinct) for name in table_names]
    replace_profiles(store, reduce(DataFrame.unionByName, fresh), store_table)
    return _fresh_profiles(store, store_table).where(F.col("table_name").isin(table_names))
