"""Append-only logs (quality results, job runs).

Logs are Parquet folders partitioned by the calendar day of their time column
(``log_date``), so trailing-window reports prune to the days they need. Rows
are only ever appended; a run's later state is a new row, and readers fold
the rows (see ``operators.run_log``). Each append is one Spark write, whose
files become visible together when the job commits. Appends of one process to
the same log take turns: a Spark write that commits clears the unfinished files
of all writes to its folder.
"""

from __future__ import annotations

from threading import Lock
from weakref import WeakValueDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import ntz_literal


PARTITION_COLUMN = "log_date"

_turns: WeakValueDictionary[str, Lock] = WeakValueDictionary()
_turns_guard = Lock()


def _turn(path: str) -> Lock:
    """The lock of the log at ``path``, kept while an append uses it."""
    with _turns_guard:
        return _turns.setdefault(path.rstrip("/"), Lock())


def append_log(df: DataFrame, path: str, time_column: str) -> None:
    """Append rows to the log at ``path``, partitioned by the day of ``time_column``."""
    dated = df.withColumn(PARTITION_COLUMN, F.coalesce(F.to_date(time_column), F.lit("1970-01-01").cast("date")))
    with _turn(path):
        dated.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def read_log(spark: SparkSession, path: str, schema: str | None = None,
             with_partition: bool = False, day=None) -> DataFrame:
    """Read a log; an absent log reads as empty. The ``log_date`` partition
    column is dropped unless ``with_partition`` (trailing-window reports use it
    to skip old day folders). With ``day``, only that day's folder is read."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if day is not None:
        df = df.where(F.col(PARTITION_COLUMN) == F.lit(day))
    return df if with_partition else df.drop(PARTITION_COLUMN)


def append_results(df: DataFrame, path: str, id_column: str, time_column: str, as_of) -> DataFrame:
    """Stamp each row with a new id and the time ``as_of``, append the rows to the
    log at ``path`` and return the appended rows as stored."""
    ts = ntz_literal(as_of)
    stamped = df.withColumns({id_column: F.uuid(), time_column: ts})
    append_log(stamped, path, time_column)
    spark = df.sparkSession
    return read_log(spark, path, day=as_of.date()).where(F.col(time_column) == ts).select(*stamped.columns)
