"""Quality-check jobs: evaluate active rules and append results to the log.

Rules are definitions: they are validated as a DataFrame, then the (bounded)
list of valid, active rules is collected to build one aggregate plan per
table. Rules that cannot run (unknown table, missing column, invalid
parameters) are reported with a reason instead of stopping the others. All
tables' results are appended in a single write.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.columns import ntz_literal

from tablesmith.operators.checks import row_verdicts, run_quality_checks, runnable_rules
from tablesmith.sources.definitions import collect_definitions, validate_check_rules
from tablesmith.sources.logs import append_log, read_log
from tablesmith.sources.tables import TableNotFound, TableStore

RESULT_LOG_SCHEMA = (
    "result_id STRING, check_id STRING, execution_time TIMESTAMP_NTZ, status STRING, "
    "records_checked BIGINT, records_failed BIGINT, failure_rate DOUBLE, details STRING"
)
JOB_RESULT_COLUMNS = [
    "result_id", "check_id", "table_name", "execution_time", "status", "records_checked",
    "records_failed", "failure_rate", "details",
]


@dataclass
class CheckRun:
    """Rows appended by one run and the rules that could not be evaluated."""

    results: DataFrame
    skipped: DataFrame


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def run_checks(store: TableStore, rules: DataFrame, result_log: str, table_name: str | None = None,
               execution_time: _dt.datetime | None = None) -> CheckRun:
    """Evaluate the active rules of one table (or of every table named by an
    active rule when None), append one result row per evaluable rule to
    ``result_log`` in a single write, and return the appended rows together with
    the rules that could not be evaluated and why."""
    spark = store.spark
    execution_time = execution_time or _now()
    active = [r for r in collect_definitions(validate_check_rules(rules).where(F.col("is_active")))
              if table_name is None or r["table_name"] == table_name]
    tables = sorted({r["table_name"] for r in active})
    parts, skipped = [], []
    for table in tables:
        try:
            df = store.read(table)
        except (TableNotFound, ValueError):
            skipped += [(r["check_id"], table, f"table {table!r} does not exist")
                        for r in active if r["table_name"] == table]
            continue
        results, problems = run_quality_checks(df, active, table, execution_time)
        parts.append(results)
        skipped += [(check_id, table, reason) for check_id, reason in problems]
    skipped_df = spark.createDataFrame(skipped, "check_id STRING, table_name STRING, reason STRING")
    if parts:
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        append_log(rows.drop("table_name"), result_log, "execution_time")
    ts = ntz_literal(execution_time)
    logged = read_log(spark, result_log, RESULT_LOG_SCHEMA, day=execution_time.date()).where(F.col("execution_time") == ts)
    names = spark.createDataFrame([(r["check_id"], r["table_name"]) for r in active],
                                  "check_id STRING, table_name STRING")
    return CheckRun(logged.join(F.broadcast(names), "check_id", "inner").select(*JOB_RESULT_COLUMNS), skipped_df)


@dataclass
class Quarantine:
    """Tables written by ``quarantine_failed_rows``, and the rules that could not be evaluated."""

    passed: DataFrame
    failed: DataFrame
    skipped: DataFrame


def quarantine_failed_rows(store: TableStore, rules: DataFrame, source: str, passed: str, failed: str) -> Quarantine:
    """Split ``source`` into rows that pass all of its active rules and rows that fail one.

    Writes the former to the table ``passed`` and the latter to ``failed``, with
    ``failed_checks``, the ids of the rules each row fails. Together they are the source, repeats included.
    """
    df = store.read(source)
    runnable, problems = runnable_rules(df, rules, source)
    judged = row_verdicts(df, runnable).checkpoint()  # judged once for both tables
    fails = F.size("failed_checks") > 0
    written = [store.spark.read.parquet(store.replace(part, name)) for part, name in
               ((judged.where(~fails).drop("failed_checks"), passed), (judged.where(fails), failed))]
    skipped = store.spark.createDataFrame([(check_id, source, reason) for check_id, reason in problems],
                                          "check_id STRING, table_name STRING, reason STRING")
    return Quarantine(*written, skipped)
