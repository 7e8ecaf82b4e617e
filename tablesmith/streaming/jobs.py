"""Streaming jobs over the append-only logs and raw order deliveries.

Sources are read with the file stream source (new files are picked up in
arrival order, ``maxFilesPerTrigger`` bounding each micro-batch), and every
query keeps its progress in a checkpoint folder, so it can be stopped and
restarted without losing or double counting rows.

* ``stream_run_states``   - current state of every job run. Each micro-batch
  folds its own snapshots; the changelog fold (end snapshot beats start
  snapshot) makes late or repeated snapshots harmless. No per-run state is kept
  in the state store.
* ``stream_order_upsert`` - newest delivered version of every order; same
  pattern, the fold keeps the greatest ``ingested_at``, so an old version
  arriving late never overwrites a newer one. Rows without an order id are
  written to a set-aside folder.
* ``stream_check_trend``  - results per day and status. Each batch adds the ids of
  its results, and the reader counts distinct ids, so a result counts once however
  often, and however late, it is delivered.
* ``stream_order_quality`` - failures per arrival day and quality rule. Batches add
  counts, and the reader takes each batch once, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesmith.functions.numbers import pct
from tablesmith.operators.checks import ROW_CHECKS, Rule, row_fails, runnable_rules
from tablesmith.operators.run_log import run_state
from tablesmith.operators.upsert import latest_per_key
from tablesmith.session import shared_folder
from tablesmith.streaming.changelog import ChangelogTable

RUN_SCHEMA = (
    "execution_id STRING, job_id STRING, started_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, "
    "status STRING, rows_processed BIGINT, rows_affected BIGINT, error_message STRING, "
    "execution_time_seconds DOUBLE"
)
ORDER_SCHEMA = (
    "order_id BIGINT, customer_id BIGINT, product_id BIGINT, order_date DATE, date_string STRING, "
    "quantity INT, unit_price DECIMAL(10,2), price STRING, total_amount DECIMAL(10,2), "
    "payment_method STRING, shipping_address STRING, order_status STRING, ingested_at TIMESTAMP_NTZ"
)
RESULT_SCHEMA = (
    "result_id STRING, check_id STRING, execution_time TIMESTAMP_NTZ, status STRING, "
    "records_checked BIGINT, records_failed BIGINT, failure_rate DOUBLE, details STRING"
)
QUALITY_SCHEMA = "ingest_date DATE, check_id STRING, records_checked BIGINT, records_failed BIGINT"
TREND_SCHEMA = "check_date DATE, status STRING, result_id STRING"
MAX_FILES = 200      # new files in one micro-batch
COMPACT_EVERY = 20   # batches between snapshots


def _source(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- job run states ------------------------------------------------------------------

def run_state_table(spark: SparkSession, path: str) -> ChangelogTable:
    return ChangelogTable(spark, path, RUN_SCHEMA, run_state)


def _maybe_compact(table: ChangelogTable, batch_id: int, compact_every: int | None) -> None:
    if compact_every and (batch_id + 1) % compact_every == 0:
        table.compact()


def stream_run_states(spark: SparkSession, source: str, out: str, checkpoint: str,
                      available_now: bool = True, max_files: int | None = MAX_FILES,
                      compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the state of every run current; ``compact_every`` batches the
    changelog is folded into a snapshot so reads stay cheap."""
    table = run_state_table(spark, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(run_state(batch), batch_id)
        _maybe_compact(table, batch_id, compact_every)

    return _start(_source(spark, source, RUN_SCHEMA, max_files), sink, checkpoint, available_now)


# -- order upsert ------------------------------------------------------------------------

def _latest_order(df: DataFrame) -> DataFrame:
    return latest_per_key(df, "order_id", "ingested_at")


def order_table(spark: SparkSession, path: str) -> ChangelogTable:
    return ChangelogTable(spark, path, ORDER_SCHEMA, _latest_order)


def stream_order_upsert(spark: SparkSession, source: str, out: str, set_aside: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = MAX_FILES,
                        compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the newest version of every order; rows without an id go to
    ``set_aside``, to be read with ``appended_rows``. Each load costs its own batch, not the whole table; reads fold
    the changelog, compacted every ``compact_every`` batches."""
    table = order_table(spark, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(_latest_order(batch), batch_id)
        (batch.where(F.col("order_id").isNull())
         .write.parquet(f"{set_aside}/batch_id={batch_id}/attempt_id={uuid.uuid4().hex}"))
        _maybe_compact(table, batch_id, compact_every)

    return _start(_source(spark, source, ORDER_SCHEMA, max_files), sink, checkpoint, available_now)


# -- quality results per day ------------------------------------------------------------

def _each_once(df: DataFrame) -> DataFrame:
    return df.select("check_date", "status", "result_id").distinct()


def trend_table(spark: SparkSession, path: str) -> ChangelogTable:
    return ChangelogTable(spark, path, TREND_SCHEMA, _each_once)


def daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """``result_count`` per ``check_date`` and ``status``, from the table that ``stream_check_trend`` keeps."""
    return trend_table(spark, path).current().groupBy("check_date", "status").agg(F.count("*").alias("result_count"))


def stream_check_trend(spark: SparkSession, source: str, out: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = MAX_FILES, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the results of every day and status as the result log arrives; read them with ``daily_counts``."""
    table = trend_table(spark, out)
    results = (_source(spark, source, RESULT_SCHEMA, max_files)
               .where(F.col("execution_time").isNotNull())
               .select(F.to_date("execution_time").alias("check_date"), "status", "result_id"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(_each_once(batch), batch_id)
        _maybe_compact(table, batch_id, compact_every)

    return _start(results, sink, checkpoint, available_now)


# -- quality of arriving orders ---------------------------------------------------------

def _added_up(counts: DataFrame) -> DataFrame:
    """Sum counts over batches. A batch that was replayed has written the same counts again, which count once."""
    key = ["ingest_date", "check_id"]
    return (counts.dropDuplicates(["batch_id", *key]).groupBy(*key)
            .agg(F.sum("records_checked").alias("records_checked"), F.sum("records_failed").alias("records_failed")))


def quality_table(spark: SparkSession, path: str) -> ChangelogTable:
    return ChangelogTable(spark, path, QUALITY_SCHEMA, _added_up)


def failures_by_day(orders: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows and failing rows for each rule and day of ``ingested_at``, from one aggregate."""
    counted = orders.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("rows"), *[F.count_if(row_fails(rule)).alias(f"failed{at}") for at, rule in enumerate(rules)])
    entries = [F.struct(F.lit(rule.check_id).alias("check_id"), F.col("rows").alias("records_checked"),
                        F.col(f"failed{at}").alias("records_failed")) for at, rule in enumerate(rules)]
    return counted.select("ingest_date", F.inline(F.array(*entries)))


def daily_quality(spark: SparkSession, path: str) -> DataFrame:
    """The counts that ``stream_order_quality`` keeps, with the share of failures."""
    return quality_table(spark, path).current().withColumn("failure_rate", pct(F.col("records_failed"), F.col("records_checked")))


def stream_order_quality(spark: SparkSession, source: str, rules: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = MAX_FILES,
                         compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep failures per arrival day and rule as orders arrive; read them with ``daily_quality``.

    Of the active rules of ``raw_orders``, those that judge each row alone take part. They are read when the stream starts.
    """
    runnable, _ = runnable_rules(spark.createDataFrame([], ORDER_SCHEMA), rules, "raw_orders")
    judged = [rule for rule in runnable if rule.check_type in ROW_CHECKS]
    if not judged:
        raise ValueError("no active rule of raw_orders judges single rows")
    table = quality_table(spark, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(failures_by_day(batch, judged), batch_id)
        _maybe_compact(table, batch_id, compact_every)

    return _start(_source(spark, source, ORDER_SCHEMA, max_files), sink, checkpoint, available_now)


# -- ready-made runs over a data folder -----------------------------------------------------

def _stream_path(data_dir: str, name: str) -> str:
    # A file stream source watches a folder or a glob; the glob names the one file.
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run_folder(spark: SparkSession, name: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_folder(spark)}/tablesmith/streams/{name}-{stamp}"


def stream_check_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result log and return the maintained counts per day and status."""
    folder = _run_folder(spark, "check_trend")
    q = stream_check_trend(spark, _stream_path(data_dir, "check_results"), f"{folder}/table",
                           f"{folder}/checkpoint")
    q.awaitTermination()
    return daily_counts(spark, f"{folder}/table")


def stream_job_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return the maintained state of every run."""
    folder = _run_folder(spark, "run_state")
    q = stream_run_states(spark, _stream_path(data_dir, "job_runs"), f"{folder}/table",
                          f"{folder}/checkpoint")
    q.awaitTermination()
    return run_state_table(spark, f"{folder}/table").current()


def stream_order_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order rows and return the maintained newest version of every order."""
    folder = _run_folder(spark, "order_upsert")
    q = stream_order_upsert(spark, _stream_path(data_dir, "raw_orders"), f"{folder}/table",
                            f"{folder}/set_aside", f"{folder}/checkpoint")
    q.awaitTermination()
    return order_table(spark, f"{folder}/table").current()


def stream_order_quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order rows and return the maintained failures per arrival day and rule."""
    folder = _run_folder(spark, "order_quality")
    q = stream_order_quality(spark, _stream_path(data_dir, "raw_orders"), spark.read.parquet(f"{data_dir}/check_rules.parquet"),
                             f"{folder}/table", f"{folder}/checkpoint")
    q.awaitTermination()
    return daily_quality(spark, f"{folder}/table")
