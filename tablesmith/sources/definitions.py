"""Loading stored quality rules and cleaning jobs.

Definitions are stored as rows whose parameters are JSON text. Loading them is
a DataFrame transformation: defaults are applied, parameters are unpacked into
typed columns, and every row is either *valid* or *rejected* with a reason.
Rejected rows are kept (quarantined) instead of being silently dropped, so that
one malformed definition never stops the others.

JSON is parsed into Spark's variant type, which tells a JSON number from a JSON
string; regular expressions are compiled by the JVM's own regex engine, the
same one that evaluates pattern checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import strict_json

CHECK_TYPES = ["NULL_CHECK", "DUPLICATE_CHECK", "RANGE_CHECK", "PATTERN_CHECK", "UNIQUENESS_CHECK"]
DEFAULT_SEVERITY = "WARNING"
DEFAULT_RANGE = (0.0, 100.0)

JOB_TYPES = ["DEDUPLICATE", "CLEAN_NULLS", "STANDARDIZE"]
NULL_STRATEGIES = ["DROP", "FILL_ZERO", "FILL_MEAN", "FILL_MODE"]
TEXT_OPERATIONS = ["UPPERCASE", "LOWERCASE", "TRIM", "REMOVE_SPECIAL_CHARS"]

RULE_COLUMNS = [
    "check_id", "check_name", "table_name", "column_name", "check_type", "min_value", "max_value",
    "pattern", "severity", "is_active", "created_at",
]
JOB_COLUMNS = [
    "job_id", "job_name", "source_table", "target_table", "transformation_type", "key_columns",
    "strategy", "columns", "column_name", "operation", "schedule", "is_active", "last_run",
    "created_at",
]

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _kind(v: Column, path: str) -> Column:
    """The JSON kind at ``path``: NULL when absent, 'VOID' for a JSON null."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(field.isNotNull(), F.schema_of_variant(field))


def _is_number_kind(kind: Column) -> Column:
    return F.greatest(*[kind.startswith(k) for k in _NUMERIC_KINDS])


def _present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != "VOID")


def _first_reason(*cases) -> Column:
    expr = None
    for cond, reason in cases:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _json(text: Column) -> tuple[Column, Column]:
    """Parse JSON text; return the variant and a flag for text that is not valid JSON.

    Valid JSON that is not an object simply has none of the expected fields.
    """
    v = strict_json(text)
    return v, text.isNotNull() & v.isNull()


def _texts(v: Column, path: str) -> Column:
    """The list of texts at ``path``; NULL for anything else, lists with other items included."""
    items = F.try_variant_get(v, path, "array<variant>")
    texts = F.forall(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.when(F.coalesce(texts, F.lit(False)), F.try_variant_get(v, path, "array<string>"))


def _text(v: Column, path: str) -> Column:
    return F.when(_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def validate_check_rules(rules: DataFrame) -> DataFrame:
    """All rules with typed parameters, defaults applied and a ``reject_reason``
    (NULL for rules that can run)."""
    v, bad_json = _json(F.col("check_parameters"))
    column = F.when(F.col("column_name") != "", F.col("column_name"))
    ctype = F.col("check_type")
    min_kind, max_kind, pat_kind = _kind(v, "$.min_value"), _kind(v, "$.max_value"), _kind(v, "$.pattern")
    pattern = F.when(pat_kind == "STRING", F.try_variant_get(v, "$.pattern", "string"))
    compiles = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()
    is_range, is_pattern = ctype == "RANGE_CHECK", ctype == "PATTERN_CHECK"
    reason = _first_reason(
        (~ctype.isin(*CHECK_TYPES) | ctype.isNull(), "unknown check type"),
        (bad_json, "parameters are not valid JSON"),
        (is_range & _present(min_kind) & ~_is_number_kind(min_kind), "min_value is not a number"),
        (is_range & _present(max_kind) & ~_is_number_kind(max_kind), "max_value is not a number"),
        (is_pattern & pattern.isNull(), "pattern is missing or not text"),
        (is_pattern & ~compiles, "pattern is not a valid regular expression"),
        ((ctype != "UNIQUENESS_CHECK") & column.isNull(), "column_name is required"),
    )
    lo = F.coalesce(F.try_variant_get(v, "$.min_value", "double"), F.lit(DEFAULT_RANGE[0]))
    hi = F.coalesce(F.try_variant_get(v, "$.max_value", "double"), F.lit(DEFAULT_RANGE[1]))
    return rules.select(
        "check_id", "check_name", "table_name",
        column.alias("column_name"),
        "check_type",
        F.when(is_range, lo).alias("min_value"),
        F.when(is_range, hi).alias("max_value"),
        F.when(is_pattern, pattern).alias("pattern"),
        F.coalesce(F.col("severity"), F.lit(DEFAULT_SEVERITY)).alias("severity"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        "created_at",
        reason.alias("reject_reason"),
    )


def load_check_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rules into (valid typed rules, rejected rules with a reason)."""
    checked = validate_check_rules(rules)
    valid = checked.where(F.col("reject_reason").isNull()).select(*RULE_COLUMNS)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def validate_cleaning_jobs(jobs: DataFrame) -> DataFrame:
    """All jobs with their configuration unpacked and a ``reject_reason``."""
    v, bad_json = _json(F.col("transformation_config"))
    jtype = F.col("transformation_type")
    keys = _texts(v, "$.key_columns")
    strategy = _text(v, "$.strategy")
    cols = _texts(v, "$.columns")
    column = _text(v, "$.column_name")
    operation = _text(v, "$.operation")
    is_dedup, is_nulls, is_std = jtype == "DEDUPLICATE", jtype == "CLEAN_NULLS", jtype == "STANDARDIZE"
    reason = _first_reason(
        (~jtype.isin(*JOB_TYPES) | jtype.isNull(), "unknown transformation type"),
        (F.col("transformation_config").isNull(), "configuration is missing"),
        (bad_json | ~F.schema_of_variant(v).startswith("OBJECT"), "configuration is not a valid JSON object"),
        (is_dedup & (keys.isNull() | (F.size(keys) == 0)), "key_columns is missing or empty"),
        (is_nulls & (strategy.isNull() | ~strategy.isin(*NULL_STRATEGIES)), "unknown strategy"),
        (is_nulls & _present(_kind(v, "$.columns")) & cols.isNull(), "columns is not a list of names"),
        (is_std & column.isNull(), "column_name is missing"),
        (is_std & (operation.isNull() | ~operation.isin(*TEXT_OPERATIONS)), "unknown operation"),
    )
    return jobs.select(
        "job_id", "job_name", "source_table", "target_table", "transformation_type",
        F.when(is_dedup, keys).alias("key_columns"),
        F.when(is_nulls, strategy).alias("strategy"),
        F.when(is_nulls, cols).alias("columns"),
        F.when(is_std, column).alias("column_name"),
        F.when(is_std, operation).alias("operation"),
        "schedule",
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        "last_run", "created_at",
        reason.alias("reject_reason"),
    )


def load_cleaning_jobs(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored jobs into (valid typed jobs, rejected jobs with a reason)."""
    checked = validate_cleaning_jobs(jobs)
    valid = checked.where(F.col("reject_reason").isNull()).select(*JOB_COLUMNS)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def load_definitions(df: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Load stored definitions of a kind (``rules`` or ``jobs``): (valid, rejected)."""
    if kind == "rules":
        return load_check_rules(df)
    if kind == "jobs":
        return load_cleaning_jobs(df)
    raise ValueError(f"unknown definition kind {kind!r}; expected rules or jobs")


def collect_definitions(df: DataFrame) -> list:
    """Bring definition rows to the Python driver.

    Only rule and job definitions are ever collected: they decide which Spark
    expressions to build, and their number does not grow with the data.
    """
    return df.collect()
