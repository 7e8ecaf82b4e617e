"""Findings over the appended profile store.

The store receives one row per table and column each time a table is
profiled. The *current* profile of a table and column is its row with the
latest ``profiled_at``, ties broken by the greater ``profile_id``. It is found
with a grouped ``max`` over the row (partial aggregation on the executors), and
every finding below starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.numbers import mean_of_hundredths, round_half_up
from tablesmith.operators.latest import greatest_per_group

STAT_COLUMNS = [
    "column_name", "data_type", "row_count", "null_count", "null_percentage", "distinct_count",
    "distinct_percentage", "min_value", "max_value", "avg_value", "profiled_at",
]


def current_profiles(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (table_name, column_name): the newest stored profile, unchanged.

    With ``columns`` only those profile columns are carried through the shuffle
    (samples, for instance, are left behind by reports that do not show them).
    """
    if columns is not None:
        needed = ["table_name", "column_name", "profiled_at", "profile_id"]
        profiles = profiles.select(*needed, *[c for c in columns if c not in needed])
    return greatest_per_group(profiles, ["table_name", "column_name"],
                              [F.col("profiled_at"), F.col("profile_id")])


def profile_detail(profiles: DataFrame, table_name: str) -> DataFrame:
    """One table's current statistics by column (samples left out)."""
    one = profiles.where(F.col("table_name") == F.lit(table_name))
    return current_profiles(one, STAT_COLUMNS).select(*STAT_COLUMNS)


def profile_summary(profiles: DataFrame, high_null_over: float = 50.0,
                    low_distinct_under: float = 1.0) -> DataFrame:
    """Per table: largest row count, columns, mostly-NULL and near-constant columns."""
    cur = current_profiles(profiles, ["row_count", "null_percentage", "distinct_percentage"])
    return (cur.groupBy("table_name")
            .agg(F.max("row_count").alias("total_rows"),
                 F.count(F.lit(1)).alias("column_count"),
                 F.count_if(F.col("null_percentage") > high_null_over).alias("high_null_columns"),
                 F.count_if(F.col("distinct_percentage") < low_distinct_under)
                 .alias("low_cardinality_columns")))


def _ranked(cur: DataFrame, measure: str, rank_name: str) -> DataFrame:
    w = Window.partitionBy("table_name").orderBy(F.desc_nulls_last(measure), F.asc("column_name"))
    return cur.select("table_name", "column_name", measure,
                      F.row_number().over(w).cast("int").alias(rank_name))


def null_ranking(profiles: DataFrame) -> DataFrame:
    """Columns of each table ranked by missing share, highest first, NULLs last."""
    return _ranked(current_profiles(profiles, ["null_percentage"]), "null_percentage", "null_rank")


def cardinality_ranking(profiles: DataFrame) -> DataFrame:
    """Columns of each table ranked by distinct share, highest first, NULLs last."""
    return _ranked(current_profiles(profiles, ["distinct_percentage"]), "distinct_percentage", "distinct_rank")


def high_null_columns(profiles: DataFrame, over: float = 20.0) -> DataFrame:
    """Current columns whose missing share is strictly above ``over``."""
    cur = current_profiles(profiles, ["null_percentage", "null_count"])
    return (cur.where(F.col("null_percentage") > over)
            .select("table_name", "column_name", "null_percentage", "null_count"))


def key_candidates(profiles: DataFrame, over: float = 95.0) -> DataFrame:
    """Current columns whose distinct share of non-NULL rows is strictly above ``over``."""
    cur = current_profiles(profiles, ["distinct_count", "distinct_percentage"])
    return (cur.where(F.col("distinct_percentage") > over)
            .select("table_name", "column_name", "distinct_count", "distinct_percentage"))


def low_cardinality_columns(profiles: DataFrame, under: float = 5.0) -> DataFrame:
    """Current columns whose distinct share is strictly below ``under``."""
    cur = current_profiles(profiles, ["distinct_count", "distinct_percentage"])
    return (cur.where(F.col("distinct_percentage") < under)
            .select("table_name", "column_name", "distinct_count", "distinct_percentage"))


def profile_overview(profiles: DataFrame) -> DataFrame:
    """One row: tables, current column profiles and their mean missing share."""
    cur = current_profiles(profiles, ["null_percentage"])
    return cur.agg(
        F.count_distinct("table_name").alias("tables_profiled"),
        F.count(F.lit(1)).alias("columns_profiled"),
        F.coalesce(mean_of_hundredths(F.col("null_percentage")), F.lit(0.0)).alias("avg_null_percentage"))


def profiled_tables(profiles: DataFrame) -> DataFrame:
    """Distinct table names with a stored profile, compared exactly."""
    return profiles.select("table_name").distinct()


def latest_profiles(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently profiled tables with their column counts."""
    per_table = profiles.groupBy("table_name").agg(
        F.count_distinct("column_name").alias("columns_profiled"),
        F.max("profiled_at").alias("last_profiled"))
    return per_table.orderBy(F.desc("last_profiled"), F.desc("table_name")).limit(n)


def profile_drift(profiles: DataFrame, run_seconds: int = 60) -> DataFrame:
    """Per table and column profiled in at least two runs: its latest profiles of the two
    last runs side by side, with the change of row count, missing share and distinct share.

    A run may list a column twice, so the earlier profile must be more than
    ``run_seconds`` older than the latest. Both come from grouped maxima, so a column
    profiled very often is reduced before the shuffle.
    """
    keys, order = ["table_name", "column_name"], [F.col("profiled_at"), F.col("profile_id")]
    rows = profiles.select(*keys, "profile_id", "profiled_at", "row_count", "null_percentage", "distinct_percentage")
    latest = greatest_per_group(rows, keys, order).select(*keys, *[F.col(c).alias(f"latest_{c}") for c in rows.columns if c not in keys])
    earlier = (rows.join(latest.select(*keys, "latest_profiled_at"), keys)
               .where(F.col("profiled_at") < F.col("latest_profiled_at") - F.expr(f"interval {run_seconds} seconds"))
               .drop("latest_profiled_at"))
    pairs = greatest_per_group(earlier, keys, order).join(latest, keys)
    return pairs.select(
        *keys, F.col("profiled_at").alias("previous_profiled_at"), "latest_profiled_at",
        F.col("row_count").alias("previous_row_count"), "latest_row_count",
        (F.col("latest_row_count") - F.col("row_count")).alias("row_count_change"),
        round_half_up(F.col("latest_null_percentage") - F.col("null_percentage"), 2).alias("null_percentage_change"),
        round_half_up(F.col("latest_distinct_percentage") - F.col("distinct_percentage"), 2).alias("distinct_percentage_change"))
