"""Cleaning jobs: read a source table, transform it, replace a target table.

Counts are exact even if executors are lost: rows before come from an
aggregate over the source, rows after from the committed target files.
Targets are replaced through ``TableStore.replace``, which writes a new version
and leaves the old one readable, so a job whose target is its source works and
a failed job leaves the target untouched.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import col_of, is_numeric_type, require_columns
from tablesmith.operators import cleaning
from tablesmith.sources.definitions import (
    NULL_STRATEGIES, collect_definitions, validate_cleaning_jobs,
)
from tablesmith.sources.logs import append_log, read_log
from tablesmith.sources.tables import TableStore, local_rows

RUN_LOG_SCHEMA = (
    "execution_id STRING, job_id STRING, started_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, "
    "status STRING, rows_processed BIGINT, rows_affected BIGINT, error_message STRING, "
    "execution_time_seconds DOUBLE"
)


@dataclass
class JobOutcome:
    """What a cleaning job wrote and how many rows it touched."""

    target_path: str
    rows_before: int
    rows_after: int
    rows_affected: int

    @property
    def duplicates_removed(self) -> int:
        return self.rows_before - self.rows_after


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _write_and_count(store: TableStore, out: DataFrame, target: str) -> tuple[str, int]:
    path = store.replace(out, target)
    return path, store.spark.read.schema(out.schema).parquet(path).count()


def plan_transformation(df: DataFrame, transformation: str, *, key_columns=None, strategy=None,
                        columns=None, column_name=None, operation=None) -> tuple[DataFrame, Column | None]:
    """The transformed frame and, for in-place edits, a predicate that is true on
    source rows the edit changes (None when rows are removed instead)."""
    if transformation == "DEDUPLICATE":
        return cleaning.deduplicate(df, list(key_columns or [])), None
    if transformation == "CLEAN_NULLS":
        if strategy not in NULL_STRATEGIES:
            raise ValueError(f"unknown strategy {strategy!r}")
        cols = list(df.columns) if columns is None else list(columns)
        require_columns(df, cols)
        if strategy == "DROP":
            return cleaning.drop_nulls(df, cols), None
        if strategy == "FILL_ZERO":
            values = {f.name: 0 for f in df.schema.fields if f.name in cols and is_numeric_type(f.dataType)}
        elif strategy == "FILL_MEAN":
            values = cleaning.column_means(df, cols)
        else:
            values = cleaning.column_modes(df, cols, incomplete_only=True)
        values = {k: v for k, v in values.items() if v is not None}
        changed = F.lit(False)
        for name in values:
            changed = changed | col_of(name).isNull()
        return cleaning.fill_values(df, values), changed
    if transformation == "STANDARDIZE":
        expr = cleaning.standardize_expr(df, column_name, operation)
        return df.withColumn(column_name, expr), ~col_of(column_name).eqNullSafe(expr)
    raise ValueError(f"unknown transformation type {transformation!r}")


def run_transformation(store: TableStore, source: str, target: str, transformation: str,
                       **params) -> JobOutcome:
    """Read ``source``, transform it, replace ``target`` and count the rows."""
    df = store.read(source)
    out, changed = plan_transformation(df, transformation, **params)
    aggs = [F.count(F.lit(1)).alias("rows")]
    if changed is not None:
        aggs.append(F.count_if(changed).alias("changed"))
    before = df.agg(*aggs).first()
    path, after = _write_and_count(store, out, target)
    affected = before["changed"] if changed is not None else before["rows"] - after
    return JobOutcome(path, before["rows"], after, affected)


def deduplicate_table(store: TableStore, source: str, target: str, key_columns: list[str]) -> JobOutcome:
    """Replace ``target`` with ``source`` keeping one row per key combination."""
    return run_transformation(store, source, target, "DEDUPLICATE", key_columns=key_columns)


def clean_null_values(store: TableStore, source: str, target: str, strategy: str,
                      columns: list[str] | None = None) -> JobOutcome:
    """Replace ``target`` with ``source`` with NULLs dropped or filled (DROP,
    FILL_ZERO, FILL_MEAN, FILL_MODE) over ``columns`` (all when None)."""
    return run_transformation(store, source, target, "CLEAN_NULLS", strategy=strategy, columns=columns)


def standardize_text_column(store: TableStore, source: str, target: str, column_name: str,
                            operation: str) -> JobOutcome:
    """Replace ``target`` with ``source`` with one text column standardized."""
    return run_transformation(store, source, target, "STANDARDIZE", column_name=column_name,
                              operation=operation)


def _log_row(spark: SparkSession, **values) -> DataFrame:
    cols = [c.split(" ")[0] for c in RUN_LOG_SCHEMA.split(", ")]
    return local_rows(spark, [tuple(values.get(c) for c in cols)], RUN_LOG_SCHEMA)


def stored_jobs(store: TableStore, run_log: str, jobs_table: str = "cleaning_jobs") -> DataFrame:
    """The stored jobs, with ``last_run`` brought up to date from the run log.

    Runs only ever append to the log, so jobs that end together all show, and the table of jobs is never rewritten.
    """
    jobs = store.read(jobs_table)
    ended = read_log(store.spark, run_log, RUN_LOG_SCHEMA).groupBy("job_id").agg(F.max("completed_at").alias("__ended"))
    return (jobs.join(ended, "job_id", "left").withColumn("last_run", F.greatest("last_run", "__ended"))
            .select(*[col_of(name) for name in jobs.columns]))


def execute_cleaning_job(store: TableStore, job_id: str, run_log: str, jobs_table: str = "cleaning_jobs",
                         definitions: list | None = None) -> DataFrame:
    """Run one stored job by id and return its final run-log row.

    A RUNNING row is appended when the run starts; the target is replaced only
    on success; the run is closed with SUCCESS or FAILED (never raising for
    problems of the job itself); its end time is the job's ``last_run``, see ``stored_jobs``. An unknown id raises before anything is logged. Inactive jobs run.

    Callers that run many jobs pass the ``definitions`` stored under this id, so that ``jobs_table``, which grows with
    the number of jobs, is read and validated once and not for every job.
    """
    spark = store.spark
    if definitions is None:
        jobs = store.read(jobs_table)
        definitions = collect_definitions(validate_cleaning_jobs(jobs.where(F.col("job_id") == F.lit(job_id))))
    if job_id is None or not definitions:
        raise KeyError(f"no cleaning job with id {job_id!r}")
    if len(definitions) > 1:
        raise ValueError(f"{len(definitions)} cleaning jobs have the id {job_id!r}")
    job = definitions[0]
    execution_id = str(uuid.uuid4())
    started = _now()
    append_log(_log_row(spark, execution_id=execution_id, job_id=job_id, started_at=started,
                        status="RUNNING"), run_log, "started_at")
    status, error, processed, affected = "SUCCESS", None, None, None
    try:
        if job["reject_reason"]:
            raise ValueError(job["reject_reason"])
        outcome = run_transformation(
            store, job["source_table"], job["target_table"], job["transformation_type"],
            **{k: job[k] for k in ("key_columns", "strategy", "columns", "column_name", "operation")
               if job[k] is not None or k == "columns"})
        processed, affected = outcome.rows_before, outcome.rows_affected
    except Exception as exc:
        status, error = "FAILED", f"{type(exc).__name__}: {exc}"
    completed = _now()
    seconds = float(int((completed - started).total_seconds()))
    final = _log_row(spark, execution_id=execution_id, job_id=job_id, started_at=started,
                     completed_at=completed, status=status, rows_processed=processed,
                     rows_affected=affected, error_message=error, execution_time_seconds=seconds)
    append_log(final, run_log, "started_at")
    return final
