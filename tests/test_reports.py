import datetime as dt

from pyspark.sql import functions as F

from tablesmith.operators import reports
from tablesmith.operators.run_log import joined_results, joined_runs
from tablesmith.operators.topk import top_rows_for_keys

T = dt.datetime


def test_top_rows_for_keys_widens_until_complete(spark):
    # every key appears ten times, so the first window holds too few keys
    df = spark.range(0, 500).select((F.col("id") % 50).alias("k"), (F.col("id") % 50 * 7 % 31).alias("t"))
    order = [F.desc("t"), F.desc("k")]
    top = top_rows_for_keys(df, order, "k", 5)
    got = [r["k"] for r in top.dropDuplicates(["k"]).orderBy(*order).limit(5).collect()]
    brute = [r["k"] for r in df.dropDuplicates(["k"]).orderBy(*order).limit(5).collect()]
    assert got == brute
    counts = {r["k"]: r["count"] for r in top.groupBy("k").count().collect()}
    assert all(counts[k] == 10 for k in got)


RESULT = ("result_id STRING, check_id STRING, execution_time TIMESTAMP_NTZ, status STRING, "
          "records_checked BIGINT, records_failed BIGINT, failure_rate DOUBLE, details STRING")
RULE = ("check_id STRING, check_name STRING, table_name STRING, column_name STRING, check_type STRING, "
        "severity STRING")


def _log(spark):
    # made-up result log: r1 delivered twice, r4 has no time, r9 belongs to a deleted rule
    results = spark.createDataFrame([
        ("r1", "a", T(2025, 6, 1), "FAILED", 10, 2, 20.0, None),
        ("r1", "a", T(2025, 6, 1), "FAILED", 10, 2, 20.0, None),
        ("r2", "b", T(2025, 6, 2), "PASSED", 10, 0, 0.0, None),
        ("r3", "a", T(2025, 6, 3), "WARNING", 10, 1, 10.0, None),
        ("r4", "b", None, "PASSED", 0, 0, None, None),
        ("r9", "gone", T(2025, 6, 4), "FAILED", 5, 5, 100.0, None),
    ], RESULT)
    rules = spark.createDataFrame([("a", "A", "t1", "x", "NULL_CHECK", "ERROR"),
                                   ("b", "B", "t2", None, "UNIQUENESS_CHECK", None)], RULE)
    return results, rules


def test_recent_results_order_and_dedup(spark):
    results, rules = _log(spark)
    got = [r["result_id"] for r in reports.recent_check_results(results, rules, n=3).collect()]
    assert got == ["r3", "r2", "r1"]
    got = [r["result_id"] for r in reports.recent_check_results(results, rules, n=10).collect()]
    assert got == ["r3", "r2", "r1", "r4"]


def test_kpis_and_filters(spark):
    results, rules = _log(spark)
    joined = joined_results(results, rules)
    k = reports.check_kpis(joined).first()
    assert (k["total"], k["passed"], k["failed"]) == (4, 2, 1)
    assert (k["passed_share"], k["failed_share"], k["avg_failure_rate"]) == (50.0, 25.0, 10.0)
    assert reports.filter_check_results(joined, statuses=[]).count() == 0
    assert reports.filter_check_results(joined, severities=None).count() == 4
    assert reports.filter_check_results(joined, severities=["ERROR"]).count() == 2  # NULL is in no list
    empty = reports.check_kpis(joined.limit(0)).first()
    assert empty["total"] == 0 and empty["passed_share"] is None and empty["avg_failure_rate"] is None


RUN = ("execution_id STRING, job_id STRING, started_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, status STRING, "
       "rows_processed BIGINT, rows_affected BIGINT, error_message STRING, execution_time_seconds DOUBLE")


def test_job_reports(spark):
    # made-up run log snapshots
    runs = spark.createDataFrame([
        ("e1", "j1", T(2025, 6, 25), None, "RUNNING", None, None, None, None),
        ("e1", "j1", T(2025, 6, 25), T(2025, 6, 25, 0, 1), "SUCCESS", 10, 1, None, 60.0),
        ("e2", "j1", T(2025, 6, 26), None, "RUNNING", None, None, None, None),
        ("e3", "j2", T(2025, 6, 20), None, "RUNNING", None, None, None, None),
        ("e3", "j2", T(2025, 6, 20), T(2025, 6, 20, 0, 0, 5), "FAILED", None, None, "boom,\n\"x\"", 5.0),
        ("e4", "gone", T(2025, 6, 27), None, "RUNNING", None, None, None, None),
    ], RUN)
    jobs = spark.createDataFrame([("j1", "clean", True, "0 * * * *"), ("j2", "clean", None, None),
                                  ("j3", "other", False, "1 * * * *")],
                                 "job_id STRING, job_name STRING, is_active BOOLEAN, schedule STRING")
    hist = [r["execution_id"] for r in reports.job_history(runs, jobs, 2).collect()]
    assert hist == ["e2", "e1"]
    rate = reports.job_success_rate(runs, T(2025, 7, 1), 7).first()["success_rate"]
    assert rate == 33.3  # e1 of e1, e2, e4 (runs of deleted jobs count, RUNNING in the denominator)
    counts = reports.job_counts(jobs).first()
    assert (counts["total_jobs"], counts["active_jobs"], counts["scheduled_jobs"]) == (3, 1, 2)
    by_name = {r["job_name"]: r["run_count"] for r in reports.executions_by_job(joined_runs(runs, jobs)).collect()}
    assert by_name == {"clean": 3}


def test_job_duration_stats_match_brute_force(spark, data_root):
    import math
    import os

    from tablesmith.plans import standard

    folder = os.path.join(data_root, "sf0.01")
    got = {r["job_id"]: r for r in standard.job_duration_stats(spark, folder).collect()}
    runs = joined_runs(spark.read.parquet(os.path.join(folder, "job_runs.parquet")),
                       spark.read.parquet(os.path.join(folder, "cleaning_jobs.parquet"))).toPandas()
    assert set(got) == set(runs["job_id"])
    for job_id, group in runs.groupby("job_id"):
        values = sorted(v for v in group["execution_time_seconds"] if v == v and v is not None)
        row = got[job_id]
        assert row["run_count"] == len(group)
        assert row["success_count"] == int((group["status"] == "SUCCESS").sum())
        for q, name in ((0.5, "median_seconds"), (0.95, "p95_seconds")):
            # the smallest value with at least a share q of the values at or below it
            expected = values[max(math.ceil(q * len(values)) - 1, 0)] if values else None
            assert row[name] == expected, (job_id, name)


def test_trailing_reports_prune_day_folders(spark, scratch):
    from tablesmith.sources.logs import append_log, read_log
    from tests.plan_text import plan_text

    # made-up result log spread over three days
    results = spark.createDataFrame([
        ("a", "c", T(2025, 6, 28, 5), "PASSED", 1, 0, 0.0, None),
        ("b", "c", T(2025, 6, 30, 5), "FAILED", 1, 1, 100.0, None),
        ("c", "c", T(2025, 6, 30, 23), "PASSED", 1, 0, 0.0, None),
    ], RESULT)
    append_log(results, scratch + "/log", "execution_time")
    log = read_log(spark, scratch + "/log", with_partition=True)
    report = reports.checks_last_24h(log, T(2025, 7, 1))
    assert report.first()["result_count"] == 2
    assert "PartitionFilters: [isnotnull(log_date" in plan_text(report)


def _brute_streaks(rows):
    by_rule = {}
    for rid, cid, when, status in sorted(set(rows), key=lambda r: (r[1], r[2], r[0])):
        by_rule.setdefault(cid, []).append(status)
    out = {}
    for cid, statuses in by_rule.items():
        best = run = 0
        for s in statuses:
            run = run + 1 if s == "FAILED" else 0
            best = max(best, run)
        out[cid] = (len(statuses), best, run)
    return out


def test_failure_streaks_do_not_depend_on_partitioning(spark):
    import random

    from tablesmith.operators.streaks import failure_streaks

    rng = random.Random(7)
    rows = []
    # made-up result log: one busy rule, two quiet ones, some results delivered twice
    for i in range(3000):
        cid = "busy" if i % 10 < 8 else ("quiet" if i % 10 == 8 else "rare")
        status = "FAILED" if rng.random() < (0.7 if cid == "busy" else 0.3) else "PASSED"
        rows.append((f"r{i:05d}", cid, T(2025, 1, 1) + dt.timedelta(minutes=i // 3), status))
    rows += rows[100:160]
    expected = _brute_streaks(rows)
    df = spark.createDataFrame([(r[0], r[1], r[2], r[3], 1, 0, 0.0, None) for r in rows], RESULT)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
        for parts in (1, 4, 13):
            got = {r["check_id"]: (r["result_count"], r["longest_failed_streak"], r["current_failed_streak"])
                   for r in failure_streaks(df, partitions=parts).collect()}
            assert got == expected, parts
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_reporting_bounds_do_not_depend_on_the_session_time_zone(spark):
    rows = [_result_row("a", T(2025, 6, 30, 0, 0, 0)), _result_row("b", T(2025, 6, 29, 23, 59, 59))]
    df = spark.createDataFrame(rows, RESULT)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert reports.checks_last_24h(df, T(2025, 7, 1)).first()["result_count"] == 1, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _result_row(rid, when):
    return (rid, "c", when, "PASSED", 1, 0, 0.0, None)
