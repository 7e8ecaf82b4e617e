"""Quality checks over a table.

Every check yields ``records_checked`` (all rows of the table, repeats
included) and ``records_failed``; status is PASSED only when nothing failed and
``failure_rate`` is the failed share rounded half up to 2 places (NULL for an
empty table).

* NULL_CHECK        - rows where the column is NULL.
* DUPLICATE_CHECK   - rows minus distinct non-NULL values, so every NULL fails.
* RANGE_CHECK       - non-NULL values outside ``[min_value, max_value]``.
* PATTERN_CHECK     - non-NULL values in which the regular expression matches
                      nowhere (the pattern carries its own anchors).
* UNIQUENESS_CHECK  - rows whose non-NULL value occurs twice or more (every
                      copy counts); with no column, rows repeated in full.

Plan shape for many rules on one table: the NULL, RANGE and PATTERN rules share
one aggregate pass, which also carries up to four DUPLICATE rules' distinct
counts; further DUPLICATE rules share distinct aggregates (batched); each
UNIQUENESS rule is a grouped count with map-side partial aggregation, so a hot
value held by a third of the rows is pre-counted on every executor before the
shuffle. The number of table scans therefore does not grow with the number of
count-style rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.columns import col_of, is_comparable, is_numeric_type, ntz_literal
from tablesmith.functions.numbers import pct
from tablesmith.sources.definitions import collect_definitions, validate_check_rules

RESULT_COLUMNS = ["status", "records_checked", "records_failed", "failure_rate", "details"]

_MESSAGES = {
    "NULL_CHECK": "rows with no value",
    "DUPLICATE_CHECK": "rows beyond the first of their value",
    "RANGE_CHECK": "values outside the allowed range",
    "PATTERN_CHECK": "values that do not match the pattern",
    "UNIQUENESS_CHECK": "rows sharing their value with another row",
}


# Types that judge each row alone.
ROW_CHECKS = ("NULL_CHECK", "RANGE_CHECK", "PATTERN_CHECK")


@dataclass(frozen=True)
class Rule:
    """One quality rule in evaluable form."""

    check_id: str
    check_type: str
    column_name: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    pattern: str | None = None

    @classmethod
    def from_row(cls, row) -> "Rule":
        return cls(row["check_id"], row["check_type"], row["column_name"], row["min_value"],
                   row["max_value"], row["pattern"])


class RuleNotEvaluable(ValueError):
    """A rule cannot run against the table it names."""


def rule_problem(df: DataFrame, rule: Rule) -> str | None:
    """Why a rule cannot run against ``df``, or None when it can."""
    if rule.check_type not in _MESSAGES:
        return f"unknown check type {rule.check_type!r}"
    if rule.column_name is None:
        if rule.check_type != "UNIQUENESS_CHECK":
            return "column_name is required"
        unorderable = [f.name for f in df.schema.fields if not is_comparable(f.dataType)]
        return f"columns {unorderable} cannot be compared" if unorderable else None
    fields = {f.name: f for f in df.schema.fields}
    if rule.column_name not in fields:
        return f"column {rule.column_name!r} does not exist"
    if rule.check_type == "RANGE_CHECK" and not is_numeric_type(fields[rule.column_name].dataType):
        return f"column {rule.column_name!r} is not numeric"
    if rule.check_type == "PATTERN_CHECK" and rule.pattern is None:
        return "pattern is missing"
    if rule.check_type in ("DUPLICATE_CHECK", "UNIQUENESS_CHECK") and not is_comparable(fields[rule.column_name].dataType):
        return f"column {rule.column_name!r} cannot be compared"
    return None


def row_fails(rule: Rule) -> Column:
    """Whether a row fails a rule that judges each row alone (NULL, RANGE and PATTERN rules)."""
    c = col_of(rule.column_name)
    if rule.check_type == "NULL_CHECK":
        return c.isNull()
    if rule.check_type == "RANGE_CHECK":
        lo = 0.0 if rule.min_value is None else float(rule.min_value)
        hi = 100.0 if rule.max_value is None else float(rule.max_value)
        return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))
    if rule.check_type == "PATTERN_CHECK":
        return c.isNotNull() & ~c.cast("string").rlike(rule.pattern)
    raise ValueError(rule.check_type)


def _scan_part(df: DataFrame, rules: list[Rule], dups: list[Rule] = ()) -> DataFrame:
    """NULL, RANGE and PATTERN rules, plus a few DUPLICATE rules whose distinct
    counts ride along in the same expanded pass: one aggregate for all of them."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(row_fails(r)).alias(f"f{i}") for i, r in enumerate(rules)]
    aggs += [F.count_distinct(col_of(r.column_name)).alias(f"d{i}") for i, r in enumerate(dups)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(r.check_id).alias("check_id"), F.col("rows").alias("records_checked"),
                        F.col(f"f{i}").alias("records_failed")) for i, r in enumerate(rules)]
    structs += [F.struct(F.lit(r.check_id).alias("check_id"), F.col("rows").alias("records_checked"),
                         (F.col("rows") - F.col(f"d{i}")).alias("records_failed")) for i, r in enumerate(dups)]
    return wide.select(F.inline(F.array(*structs)))


def _duplicate_part(df: DataFrame, rules: list[Rule], batch: int = 4) -> list[DataFrame]:
    """DUPLICATE rules: rows minus distinct non-NULL values, distincts batched."""
    parts = []
    for k in range(0, len(rules), batch):
        chunk = rules[k:k + batch]
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [F.count_distinct(col_of(r.column_name)).alias(f"d{i}") for i, r in enumerate(chunk)]
        wide = df.agg(*aggs)
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(r.check_id).alias("check_id"), F.col("rows").alias("records_checked"),
                     (F.col("rows") - F.col(f"d{i}")).alias("records_failed"))
            for i, r in enumerate(chunk)]))))
    return parts


def _uniqueness_part(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows whose key occurs twice or more; the key is one column or the whole row."""
    if rule.column_name is None:
        counts = df.groupBy(*[col_of(c) for c in df.columns]).count()
        repeated = F.col("count") > 1
    else:
        key = col_of(rule.column_name)
        counts = df.groupBy(key.alias("k")).count()
        repeated = F.col("k").isNotNull() & (F.col("count") > 1)
    return counts.agg(
        F.lit(rule.check_id).alias("check_id"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("records_checked"),
        F.coalesce(F.sum(F.when(repeated, F.col("count"))), F.lit(0)).cast("long").alias("records_failed"))


def evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate rules against one table: one row per rule with ``check_id``,
    ``check_type``, ``records_checked`` and ``records_failed``.

    Raises ``RuleNotEvaluable`` if a rule cannot run; filter rules with
    ``rule_problem`` first to skip such rules instead.
    """
    for r in rules:
        problem = rule_problem(df, r)
        if problem:
            raise RuleNotEvaluable(f"rule {r.check_id}: {problem}")
    scan = [r for r in rules if r.check_type in ROW_CHECKS]
    dups = [r for r in rules if r.check_type == "DUPLICATE_CHECK"]
    uniq = [r for r in rules if r.check_type == "UNIQUENESS_CHECK"]
    parts = []
    if scan or dups:
        parts.append(_scan_part(df, scan, dups[:4]))
        dups = dups[4:]
    parts += _duplicate_part(df, dups)
    parts += [_uniqueness_part(df, r) for r in uniq]
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "check_id STRING, check_type STRING, records_checked BIGINT, records_failed BIGINT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    types = F.create_map(*[x for r in rules for x in (F.lit(r.check_id), F.lit(r.check_type))])
    return out.select("check_id", types[F.col("check_id")].alias("check_type"),
                      F.col("records_checked").cast("long"), F.col("records_failed").cast("long"))


def row_verdicts(df: DataFrame, rules: list[Rule], name: str = "failed_checks") -> DataFrame:
    """Add to every row the ids of the rules it fails, in ascending order (none: an empty list).

    A row fails a DUPLICATE rule when its value is NULL or occurs in another row, and a
    UNIQUENESS rule when its value, or without a column the whole row, occurs in
    another row. Equal rows are judged once and handed out again as often as they came, so
    whole-row rules need no join; each column with such a rule takes one join
    with its repeated values.
    """
    copies = "__copies"
    judged = df.groupBy(*[col_of(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(copies))
    repeated = {}
    for at, column in enumerate(sorted({r.column_name for r in rules if r.check_type not in ROW_CHECKS and r.column_name})):
        values = (df.where(col_of(column).isNotNull()).groupBy(col_of(column).alias(f"__value{at}")).count()
                  .where(F.col("count") > 1).select(f"__value{at}"))
        judged = judged.join(values, col_of(column) == F.col(f"__value{at}"), "left")
        repeated[column] = F.col(f"__value{at}").isNotNull()

    def fails(rule: Rule) -> Column:
        if rule.check_type in ROW_CHECKS:
            return row_fails(rule)
        if rule.column_name is None:
            return F.col(copies) > 1
        missing = col_of(rule.column_name).isNull() if rule.check_type == "DUPLICATE_CHECK" else F.lit(False)
        return missing | repeated[rule.column_name]

    failed = F.array(*[F.when(fails(r), F.lit(r.check_id)) for r in sorted(rules, key=lambda r: r.check_id)]).cast("array<string>")
    return (judged.withColumn(name, F.array_compact(failed))
            .withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .select(*[col_of(c) for c in df.columns], name))


def with_outcome(counts: DataFrame) -> DataFrame:
    """Add status, failure rate and a JSON ``details`` message to rule counts."""
    failed, checked = F.col("records_failed"), F.col("records_checked")
    noun = F.coalesce(F.create_map(*[x for k, v in _MESSAGES.items() for x in (F.lit(k), F.lit(v))])
                      [F.col("check_type")], F.lit("failing rows"))
    message = F.concat(failed.cast("string"), F.lit(" "), noun)
    return counts.withColumns({
        "status": F.when(failed == 0, F.lit("PASSED")).otherwise(F.lit("FAILED")),
        "failure_rate": pct(failed, checked),
        "details": F.to_json(F.struct(message.alias("message"))),
    })


def _single(df: DataFrame, rule: Rule) -> DataFrame:
    return with_outcome(evaluate_rules(df, [rule])).select(*RESULT_COLUMNS)


def check_null(df: DataFrame, column: str) -> DataFrame:
    """One result row: rows where ``column`` is NULL (empty text is not NULL)."""
    return _single(df, Rule("null", "NULL_CHECK", column))


def check_duplicate(df: DataFrame, column: str) -> DataFrame:
    """One result row: rows minus distinct non-NULL values of ``column``."""
    return _single(df, Rule("duplicate", "DUPLICATE_CHECK", column))


def check_range(df: DataFrame, column: str, min_value: float = 0.0, max_value: float = 100.0) -> DataFrame:
    """One result row: non-NULL values outside the inclusive bounds."""
    return _single(df, Rule("range", "RANGE_CHECK", column, min_value, max_value))


def check_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """One result row: non-NULL values in which ``pattern`` matches nowhere."""
    return _single(df, Rule("pattern", "PATTERN_CHECK", column, pattern=pattern))


def check_uniqueness(df: DataFrame, column: str | None = None) -> DataFrame:
    """One result row: rows whose non-NULL value of ``column`` repeats, or, with no
    column, rows repeated in full (NULL equal to NULL)."""
    return _single(df, Rule("uniqueness", "UNIQUENESS_CHECK", column or None))


def runnable_rules(df: DataFrame, rules, table_name: str) -> tuple[list[Rule], list[tuple[str, str]]]:
    """The active rules of ``table_name`` that can run on ``df``, and (check_id, reason) for those that can't.

    ``rules`` is the stored rule table, or rows that ``validate_check_rules`` has made of it.
    """
    if isinstance(rules, DataFrame):
        rules = collect_definitions(validate_check_rules(rules)
                                    .where(F.col("is_active") & (F.col("table_name") == F.lit(table_name))))
    runnable, skipped = [], []
    for row in rules:
        if row["is_active"] and row["table_name"] == table_name:
            rule = Rule.from_row(row)
            problem = row["reject_reason"] or rule_problem(df, rule)
            if problem:
                skipped.append((rule.check_id, problem))
            else:
                runnable.append(rule)
    return runnable, skipped


def run_quality_checks(df: DataFrame, rules, table_name: str, execution_time) -> tuple[DataFrame, list]:
    """Evaluate the active, valid rules that name ``table_name`` against ``df``.

    ``rules`` is the stored rule table (a DataFrame) or rows already produced by
    ``validate_check_rules`` and collected (so a run over many tables validates
    the definitions once). Returns (one result row per evaluable rule with a new
    ``result_id`` and the given ``execution_time``, [(check_id, reason) for rules
    that cannot run]). Only rule definitions reach the driver; ``df`` is
    aggregated on the executors.
    """
    runnable, skipped = runnable_rules(df, rules, table_name)
    counts = with_outcome(evaluate_rules(df, runnable))
    ts = ntz_literal(execution_time)
    results = counts.select(F.uuid().alias("result_id"), "check_id", F.lit(table_name).alias("table_name"),
                            ts.alias("execution_time"), "status", "records_checked", "records_failed",
                            "failure_rate", "details")
    return results, skipped
