"""Reports over the quality-result log, the job run log and business tables.

Each report is a lazy DataFrame. Trailing-window reports take an explicit
``as_of`` time (the end of the window is open: later rows count too), so they
are reproducible; filters on the log's time column reach the Parquet scan.
"Top n" reports sort with a total order (time, then id) and use a bounded
top-k, so no task holds more than ``n`` rows per partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import ntz_literal

from tablesmith.functions.numbers import exact_mean, mean_of_hundredths, round_half_up, share
from tablesmith.sources.logs import PARTITION_COLUMN
from tablesmith.operators.latest import greatest_per_group
from tablesmith.operators.topk import top_rows_for_keys
from tablesmith.operators.run_log import (
    HISTORY_COLUMNS, JOINED_RESULT_COLUMNS, distinct_results, joined_results, joined_runs, run_state,
)


def _at_or_after(df: DataFrame, time_column: str, as_of: _dt.datetime, **delta) -> DataFrame:
    """Rows with ``time_column`` at or after ``as_of`` minus ``delta``.

    Logs written by this library are partitioned by ``log_date``; when that
    column is present the same bound is applied to it, so whole day folders
    are skipped instead of being scanned.
    """
    bound = as_of - _dt.timedelta(**delta)
    out = df.where(F.col(time_column) >= ntz_literal(bound))
    if PARTITION_COLUMN in df.columns:
        out = out.where(F.col(PARTITION_COLUMN) >= F.lit(bound.date()))
    return out


# -- quality results -------------------------------------------------------------

def check_catalog(rules: DataFrame) -> DataFrame:
    """All stored rules, active or not, with their descriptive fields as stored."""
    return rules.select("check_id", "check_name", "table_name", "column_name", "check_type",
                        "severity", "is_active", "created_at")


def recent_check_results(results: DataFrame, rules: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` latest joined results (NULL times last, ties by result_id descending).

    Repeated deliveries of a result are identical rows, so a bounded top-k of
    raw joined rows holds the answer; only those rows are deduplicated.
    """
    order = [F.desc_nulls_last("execution_time"), F.desc("result_id")]
    if n is None:
        return joined_results(results, rules).select(*JOINED_RESULT_COLUMNS).orderBy(*order)
    raw = joined_results(results, rules, distinct=False).select(*JOINED_RESULT_COLUMNS)
    top = top_rows_for_keys(raw, order, "result_id", n)
    return top.dropDuplicates(["result_id"]).orderBy(*order).limit(n)


def check_kpis(joined: DataFrame) -> DataFrame:
    """One row of counts and shares over joined results (each result once)."""
    agg = joined.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "PASSED").alias("passed"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        mean_of_hundredths(F.col("failure_rate")).alias("avg_failure_rate"))
    return agg.select(
        "total", "passed", "failed",
        share(F.col("passed"), F.col("total"), 1).alias("passed_share"),
        share(F.col("failed"), F.col("total"), 1).alias("failed_share"),
        "avg_failure_rate")


def filter_check_results(joined: DataFrame, statuses=None, tables=None, severities=None) -> DataFrame:
    """Keep results passing all given membership tests.

    An omitted list (None) applies no test; an empty list keeps nothing; NULL is
    never a member.
    """
    out = joined
    for name, values in (("status", statuses), ("table_name", tables), ("severity", severities)):
        if values is None:
            continue
        values = list(values)
        out = out.where(F.col(name).isin(*values) if values else F.lit(False))
    return out


def check_status_distribution(joined: DataFrame) -> DataFrame:
    return joined.groupBy("status").agg(F.count(F.lit(1)).alias("result_count"))


def check_severity_distribution(joined: DataFrame) -> DataFrame:
    return joined.groupBy("severity").agg(F.count(F.lit(1)).alias("result_count"))


def checks_last_24h(results: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Distinct results logged at or after ``as_of`` minus one day (orphans included)."""
    recent = _at_or_after(results, "execution_time", as_of, days=1)
    return recent.agg(F.count_distinct("result_id").alias("result_count"))


def check_daily_trend(results: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Distinct results per calendar day and status since ``as_of`` minus ``days``."""
    recent = _at_or_after(results, "execution_time", as_of, days=days)
    return (recent.groupBy(F.to_date("execution_time").alias("check_date"), "status")
            .agg(F.count_distinct("result_id").alias("result_count")))


def check_result_lateness(results: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per day of the results' times: how many were delivered late or never, how long the
    slowest 5% took, and when the day was complete.

    A result counts from its first delivery. The 95th percentile is exact without
    gathering a day's results in one task: they are counted by whole seconds, and only
    the second that holds the percentile is looked at more closely.
    """
    first = deliveries.groupBy("result_id").agg(F.min("delivered_at").alias("delivered_at"))
    timed = (results.where(F.col("execution_time").isNotNull()).select("result_id", "execution_time").distinct()
             .join(first, "result_id", "left")
             .select(F.to_date("execution_time").alias("check_date"), "delivered_at",
                     F.expr("timestampdiff(MICROSECOND, execution_time, delivered_at)").alias("micros"))
             .withColumn("second", F.floor(F.col("micros") / 1_000_000)))
    days = timed.groupBy("check_date").agg(
        F.count("*").alias("result_count"), F.count_if(F.col("delivered_at").isNull()).alias("undelivered_count"),
        F.count_if(F.to_date("delivered_at") > F.col("check_date")).alias("next_day_count"),
        (F.max("micros") / 1_000_000).alias("max_delay_seconds"), F.max("delivered_at").alias("last_delivered_at"))

    def reached(counted: DataFrame, value: str) -> DataFrame:
        """Per day, the smallest ``value`` up to which ``wanted`` results lie, and how many lie below it."""
        upto = F.sum("n").over(Window.partitionBy("check_date").orderBy(value))
        return (counted.withColumn("below", F.col("below") + upto - F.col("n"))
                .where((F.col("below") < F.col("wanted")) & (F.col("below") + F.col("n") >= F.col("wanted")))
                .select("check_date", value, "below", "wanted"))

    delivered = F.col("result_count") - F.col("undelivered_count")
    wanted = days.select("check_date", F.ceil(delivered * 95 / 100).alias("wanted"), F.lit(0).cast("long").alias("below"))
    seconds = timed.where("second is not null").groupBy("check_date", "second").agg(F.count("*").alias("n"))
    inside = (timed.join(reached(seconds.join(wanted, "check_date"), "second"), ["check_date", "second"])
              .groupBy("check_date", "micros", "below", "wanted").agg(F.count("*").alias("n")))
    slow = reached(inside, "micros").select("check_date", (F.col("micros") / 1_000_000).alias("p95_delay_seconds"))
    return days.join(slow, "check_date", "left").select(
        "check_date", "result_count", "undelivered_count", "next_day_count", "p95_delay_seconds", "max_delay_seconds", "last_delivered_at")


def check_failures_by_table(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Failed results and failed records per rule table and day."""
    failed = results.where((F.col("status") == "FAILED") & F.col("execution_time").isNotNull())
    joined = joined_results(failed, rules)
    return (joined.groupBy("table_name", F.to_date("execution_time").alias("check_date"))
            .agg(F.count(F.lit(1)).alias("failed_results"),
                 F.sum("records_failed").alias("failed_records")))


def rule_latest_status(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Every rule with the outcome of its latest timed result (NULLs when none).

    The latest result per rule is a grouped ``max`` with partial aggregation,
    so rules with very many results cost no more per executor than others.
    """
    timed = results.where(F.col("execution_time").isNotNull()).select(
        "check_id", "result_id", "execution_time", "status", "records_failed", "failure_rate")
    latest = greatest_per_group(timed, ["check_id"], [F.col("execution_time"), F.col("result_id")])
    return (rules.select("check_id", "check_name", "table_name", "check_type", "severity", "is_active")
            .join(latest, "check_id", "left")
            .select("check_id", "check_name", "table_name", "check_type", "severity", "is_active",
                    F.col("status").alias("last_status"),
                    F.col("execution_time").alias("last_execution_time"),
                    F.col("records_failed").alias("last_records_failed"),
                    F.col("failure_rate").alias("last_failure_rate")))


def rule_pass_rates(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Every stored rule with its result counts over the whole log (each result
    once): results, failed, passed share (1 place) and mean failure rate (2 places).
    Rules without results have zero counts and NULL shares."""
    per_rule = (distinct_results(results.select("result_id", "check_id", "status", "failure_rate"))
                .groupBy("check_id")
                .agg(F.count(F.lit(1)).alias("result_count"),
                     F.count_if(F.col("status") == "FAILED").alias("failed_count"),
                     F.count_if(F.col("status") == "PASSED").alias("passed"),
                     mean_of_hundredths(F.col("failure_rate")).alias("avg_failure_rate")))
    return (rules.select("check_id", "check_name", "table_name", "check_type")
            .join(per_rule, "check_id", "left")
            .select("check_id", "check_name", "table_name", "check_type",
                    F.coalesce("result_count", F.lit(0)).alias("result_count"),
                    F.coalesce("failed_count", F.lit(0)).alias("failed_count"),
                    share(F.col("passed"), F.col("result_count"), 1).alias("pass_share"),
                    "avg_failure_rate"))


# -- jobs --------------------------------------------------------------------------

def job_counts(jobs: DataFrame) -> DataFrame:
    return jobs.agg(F.count(F.lit(1)).alias("total_jobs"),
                    F.count_if(F.col("is_active")).alias("active_jobs"),
                    F.count_if(F.col("schedule").isNotNull()).alias("scheduled_jobs"))


def job_last_run(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored jobs with the latest end time of any of their runs, failed included."""
    last = runs.groupBy("job_id").agg(F.max("completed_at").alias("last_run"))
    return (jobs.drop("last_run").join(last, "job_id", "left")
            .select("job_id", "job_name", "source_table", "target_table", "transformation_type",
                    "schedule", "is_active", "last_run", "created_at"))


def job_history(runs: DataFrame, jobs: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` latest runs (by start, ties by execution_id descending) with job names.

    All snapshots of a run share its start time, so a bounded top-k of raw
    snapshots (of runs whose job exists) holds every snapshot of the answer's
    runs; only those are folded.
    """
    order = [F.desc("started_at"), F.desc("execution_id")]
    if n is None:
        return joined_runs(runs, jobs).select(*HISTORY_COLUMNS).orderBy(*order)
    known = runs.join(jobs.select("job_id"), "job_id", "left_semi")
    top = top_rows_for_keys(known.select(*runs.columns), order, "execution_id", n)
    return joined_runs(top, jobs).select(*HISTORY_COLUMNS).orderBy(*order).limit(n)


def recent_jobs(runs: DataFrame, jobs: DataFrame, n: int = 10) -> DataFrame:
    """Short form of the ``n`` latest runs."""
    return (job_history(runs, jobs, n)
            .select("job_name", "status", "rows_processed", "execution_time_seconds", "started_at"))


def job_kpis(joined: DataFrame) -> DataFrame:
    """Runs, success share, mean duration and rows processed over joined runs."""
    agg = joined.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("ok"),
        F.avg("execution_time_seconds").alias("avg_d"),
        F.sum("rows_processed").alias("rows"))
    return agg.select(
        "total_runs",
        F.coalesce(share(F.col("ok"), F.col("total_runs"), 1), F.lit(0.0)).alias("success_rate"),
        round_half_up(F.col("avg_d"), 1).alias("avg_duration_seconds"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("total_rows_processed"))


def job_status_distribution(joined: DataFrame) -> DataFrame:
    return joined.groupBy("status").agg(F.count(F.lit(1)).alias("run_count"))


def executions_by_job(joined: DataFrame) -> DataFrame:
    """Runs per job name, so jobs sharing a name merge."""
    return joined.groupBy("job_name").agg(F.count(F.lit(1)).alias("run_count"))


def _recent_runs(runs: DataFrame, as_of: _dt.datetime, days: int) -> DataFrame:
    # A run's start time is the same in all its snapshots, so the time filter can
    # run before the fold and reach the scan.
    return run_state(_at_or_after(runs, "started_at", as_of, days=days), ["started_at"])


def job_success_rate(runs: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """SUCCESS share of runs started since ``as_of`` minus ``days`` (0 when none)."""
    recent = _recent_runs(runs, as_of, days)
    agg = recent.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "SUCCESS").alias("ok"))
    return agg.select(F.coalesce(share(F.col("ok"), F.col("n"), 1), F.lit(0.0)).alias("success_rate"))


def job_daily_trend(runs: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    recent = _recent_runs(runs, as_of, days)
    return (recent.groupBy(F.to_date("started_at").alias("execution_date"), "status")
            .agg(F.count(F.lit(1)).alias("run_count")))


def dashboard_kpis(profiles: DataFrame, results: DataFrame, jobs: DataFrame, runs: DataFrame,
                   as_of: _dt.datetime) -> DataFrame:
    """One row of headline figures. Each figure is a one-row aggregate; they are
    stacked (each row filling its own column) and collapsed with ``max``, so no
    join is needed."""
    figures = {
        "tables_profiled": profiles.agg(F.count_distinct("table_name").alias("v")),
        "checks_last_24h": checks_last_24h(results, as_of).select(F.col("result_count").alias("v")),
        "active_jobs": jobs.agg(F.count_if(F.col("is_active")).alias("v")),
        "job_success_rate": job_success_rate(runs, as_of, 7).select(F.col("success_rate").alias("v")),
    }
    types = {"tables_profiled": "bigint", "checks_last_24h": "bigint", "active_jobs": "bigint",
             "job_success_rate": "double"}
    stacked = None
    for name, frame in figures.items():
        row = frame.select(*[(F.col("v") if other == name else F.lit(None)).cast(types[other]).alias(other)
                             for other in figures])
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.agg(*[F.max(name).alias(name) for name in figures])


def table_freshness(profiles: DataFrame, rules: DataFrame, results: DataFrame, jobs: DataFrame,
                    runs: DataFrame) -> DataFrame:
    """Per table named by a profile, a rule or a job's source: when it was last
    profiled, last checked (latest timed result of its rules) and last cleaned
    (latest end of a successful run of a job reading it); NULL when never.

    Each figure is a grouped ``max`` (repeated log rows do not change a maximum,
    so no deduplication is needed); the three are stacked and collapsed per
    table. Every named table has a row, also one that was never profiled, checked or cleaned.
    """
    profiled = profiles.groupBy("table_name").agg(F.max("profiled_at").alias("t"))
    checked = (results.where(F.col("execution_time").isNotNull())
               .join(rules.select("check_id", "table_name"), "check_id", "inner")
               .groupBy("table_name").agg(F.max("execution_time").alias("t")))
    cleaned = (runs.where(F.col("status") == "SUCCESS")
               .join(jobs.select("job_id", F.col("source_table").alias("table_name")),
                     "job_id", "inner")
               .groupBy("table_name").agg(F.max("completed_at").alias("t")))
    names = ["last_profiled_at", "last_checked_at", "last_cleaned_at"]
    stacked = None
    for name, frame in zip(names, (profiled, checked, cleaned)):
        row = frame.select("table_name", *[(F.col("t") if other == name else F.lit(None))
                                           .cast("timestamp_ntz").alias(other) for other in names])
        stacked = row if stacked is None else stacked.unionByName(row)
    named = rules.select("table_name").unionByName(jobs.select(F.col("source_table").alias("table_name")))
    return (stacked.unionByName(named, allowMissingColumns=True)
            .groupBy("table_name").agg(*[F.max(n).alias(n) for n in names]))


# -- business summaries --------------------------------------------------------------

def customer_summary(customers: DataFrame) -> DataFrame:
    """Per non-NULL country and status as stored: customers, mean and total value."""
    return (customers.where(F.col("country").isNotNull())
            .groupBy("country", "status")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 exact_mean(F.col("lifetime_value"), customers.schema["lifetime_value"].dataType)
                 .alias("avg_lifetime_value"),
                 F.sum("lifetime_value").alias("total_lifetime_value")))


def product_inventory(products: DataFrame) -> DataFrame:
    """Per category of active products: count, stock, mean price and stock value."""
    return (products.where(F.col("is_active"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("stock_quantity").cast("long").alias("total_stock"),
                 exact_mean(F.col("price"), products.schema["price"].dataType).alias("avg_price"),
                 F.sum(F.col("price") * F.col("stock_quantity")).alias("inventory_value")))


def job_duration_stats(jobs: DataFrame, runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stored job: runs, successful runs, and the median and 95th percentile of run
    time in seconds (runs without a duration are ignored). Takes folded ``runs``; a job
    that never ran has zero counts and NULL times.

    Percentiles come from ``percentile_approx``, a bounded sketch per group, so a
    job with a third of all runs does not gather its durations in one task; the
    rank error is at most 1/``accuracy`` of the job's runs (exact for jobs with
    fewer runs than ``accuracy``).
    """
    q = F.percentile_approx("execution_time_seconds", [0.5, 0.95], accuracy)
    agg = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_count"),
        q.alias("q"))
    zero = F.lit(0)
    return jobs.select("job_id", "job_name").join(agg, "job_id", "left").select(
        "job_id", "job_name", F.coalesce("run_count", zero).alias("run_count"), F.coalesce("success_count", zero).alias("success_count"),
                      F.col("q")[0].alias("median_seconds"), F.col("q")[1].alias("p95_seconds"))
