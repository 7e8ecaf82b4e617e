"""Quality rules that the stored profiles suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.profile_store import current_profiles

NUMBER_TYPES = ("NUMBER", "INTEGER", "FLOAT")
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def suggest_check_rules(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """What every column's data keeps today and no stored rule, active or not, checks yet.

    From the current profile of each column with values: NULL_CHECK where none is
    missing, UNIQUENESS_CHECK where none repeats, and RANGE_CHECK from the smallest to the largest
    number. Each proposed rule passes on the data that was profiled.
    """
    needed = ["data_type", "row_count", "null_count", "distinct_count", "min_value", "max_value"]
    filled = current_profiles(profiles, needed).where(F.col("row_count") > F.col("null_count"))
    is_number = (F.col("data_type").isin(*NUMBER_TYPES) & F.col("min_value").rlike(NUMBER_TEXT) & F.col("max_value").rlike(NUMBER_TEXT))
    nothing = F.lit(None).cast("double")
    rule = lambda kind, low=nothing, high=nothing: F.struct(F.lit(kind).alias("check_type"), low.alias("min_value"), high.alias("max_value"))
    bounds = [F.col(name).try_cast("double") for name in ("min_value", "max_value")]
    proposed = F.array_compact(F.array(
        F.when(F.col("null_count") == 0, rule("NULL_CHECK")),
        F.when(F.col("distinct_count") == F.col("row_count") - F.col("null_count"), rule("UNIQUENESS_CHECK")),
        F.when(is_number, rule("RANGE_CHECK", *bounds))))
    key = ["table_name", "column_name", "check_type"]
    return (filled.select("table_name", "column_name", F.inline(proposed))
            .join(rules.select(*key).distinct(), key, "left_anti").select(*key, "min_value", "max_value"))
