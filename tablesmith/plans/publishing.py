"""Orders that are published only after they have been checked."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import strict_iso_date
from tablesmith.operators.checks import evaluate_rules, runnable_rules, with_outcome
from tablesmith.operators.upsert import latest_per_key, split_null_keys
from tablesmith.sources.catalog import point_table
from tablesmith.sources.definitions import validate_check_rules
from tablesmith.sources.logs import append_results
from tablesmith.sources.tables import TableStore

BLOCKING = ("ERROR", "CRITICAL")


@dataclass
class Publication:
    """Whether the target was replaced, each rule's counts before and after cleaning, and the rules that could not be evaluated."""

    published: bool
    rules: DataFrame
    skipped: DataFrame


def clean_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest version of each order that has a readable date, with missing quantities as 0, and the rows set aside.

    Set aside are rows without an ``order_id``, and newest versions whose ``date_string`` is not a yyyy-MM-dd date.
    """
    keyed, unkeyed = split_null_keys(raw, "order_id")
    newest = latest_per_key(keyed, "order_id", "ingested_at")
    readable = strict_iso_date(F.col("date_string")).isNotNull()
    clean = newest.where(readable).withColumn("quantity", F.coalesce("quantity", F.lit(0)))
    return clean, unkeyed.unionByName(newest.where(~readable))


def publish_checked_orders(store: TableStore, rules: DataFrame, source: str, target: str, set_aside: str, result_log: str,
                           rules_for: str = "raw_orders", checked_at: _dt.datetime | None = None) -> Publication:
    """Clean ``source``, check the result, and let it replace ``target`` unless a serious rule fails.

    ``target`` is a catalog table, and so may be ``source``; both names may be qualified. The
    cleaned rows are written to the table ``<target>_candidate``, and the rules stored for
    ``rules_for`` run on what was written. If none of severity ERROR or CRITICAL has a failure
    there, the target takes over these very files; else it stays as it is. The
    candidate's results are appended to ``result_log`` either way.
    """
    spark = store.spark
    raw = store.read(source)
    clean, aside = clean_orders(raw)
    store.replace(aside, set_aside)
    path = store.replace(clean, f"{target}_candidate")
    candidate = spark.read.parquet(path)
    runnable, problems = runnable_rules(raw, rules, rules_for)
    counted = evaluate_rules(candidate, runnable).checkpoint()
    append_results(with_outcome(counted).drop("check_type"), result_log, "result_id", "execution_time",
                   checked_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
    counts = lambda df, when: df.select("check_id", F.col("records_checked").alias(f"rows_{when}"), F.col("records_failed").alias(f"failed_{when}"))
    severities = validate_check_rules(rules).select("check_id", "severity")
    report = (counts(evaluate_rules(raw, runnable), "before").join(counts(counted, "after"), "check_id").join(severities, "check_id")
              .withColumn("blocks", F.col("severity").isin(*BLOCKING) & (F.col("failed_after") > 0))).checkpoint()
    published = not report.where("blocks").count()
    if published:
        point_table(spark, target, path)
    skipped = spark.createDataFrame([(check_id, source, reason) for check_id, reason in problems],
                                    "check_id STRING, table_name STRING, reason STRING")
    return Publication(published, report.select("check_id", "severity", "rows_before", "rows_after", "failed_before", "failed_after",
                                                "blocks", F.lit(published).alias("published")), skipped)
