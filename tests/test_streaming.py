import datetime as dt
import os

from pyspark.sql import functions as F

from tablesmith.operators import reports
from tablesmith.operators.run_log import run_state
from tablesmith.streaming import jobs
from tablesmith.streaming.changelog import appended_rows

T = dt.datetime


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _result(rid, when, status="PASSED"):
    return (rid, "c1", when, status, 10, 0, 0.0, None)


def test_check_trend_counts_late_and_repeated_results_and_restarts(spark, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    # made-up result log deliveries; r2 arrives twice, r4 arrives two days late
    _write(spark, [_result("r1", T(2025, 3, 1, 10)), _result("r2", T(2025, 3, 1, 11), "FAILED")],
           jobs.RESULT_SCHEMA, src, "f1")
    _write(spark, [_result("r3", T(2025, 3, 3, 9)), _result("r2", T(2025, 3, 1, 11), "FAILED"),
                   _result("r5", None)], jobs.RESULT_SCHEMA, src, "f2")
    _write(spark, [_result("r4", T(2025, 3, 1, 23))], jobs.RESULT_SCHEMA, src, "f3")
    jobs.stream_check_trend(spark, src + "/*", out, ck, max_files=1).awaitTermination()
    current = lambda: jobs.daily_counts(spark, out).collect()
    got = {(r["check_date"], r["status"]): r["result_count"] for r in current()}
    assert got == {(dt.date(2025, 3, 1), "PASSED"): 2, (dt.date(2025, 3, 1), "FAILED"): 1,
                   (dt.date(2025, 3, 3), "PASSED"): 1}
    # a restart with the same checkpoint picks up only the new file
    _write(spark, [_result("r6", T(2025, 3, 3, 12)), _result("r3", T(2025, 3, 3, 9))], jobs.RESULT_SCHEMA, src, "f4")
    jobs.stream_check_trend(spark, src + "/*", out, ck, max_files=1).awaitTermination()
    got = {(r["check_date"], r["status"]): r["result_count"] for r in current()}
    assert got[(dt.date(2025, 3, 3), "PASSED")] == 2 and got[(dt.date(2025, 3, 1), "PASSED")] == 2
    # equal to the batch count over everything delivered
    batch = spark.read.schema(jobs.RESULT_SCHEMA).parquet(src + "/*")
    expected = (batch.where(F.col("execution_time").isNotNull())
                .groupBy(F.to_date("execution_time").alias("check_date"), "status")
                .agg(F.count_distinct("result_id").alias("result_count")))
    assert sorted(map(tuple, expected.collect())) == sorted(map(tuple, current()))


def test_replayed_batch_is_counted_once(spark, scratch):
    path = os.path.join(scratch, "t")
    table = jobs.trend_table(spark, path)
    day = lambda *ids: spark.createDataFrame([(dt.date(2025, 1, 1), "PASSED", i) for i in ids], jobs.TREND_SCHEMA)
    count = lambda: jobs.daily_counts(spark, path).first()["result_count"]
    table.write_batch(day("a", "b", "c"), 0)
    table.write_batch(day("a", "b", "c"), 0)  # the same batch written again after a crash
    table.write_batch(day("d", "e", "f"), 1)
    assert count() == 6
    table.compact()
    table.write_batch(day("a", "g", "h"), 2)
    assert count() == 8
    table.compact()
    assert count() == 8


def _snap(eid, status, end=None, rows=None):
    return (eid, "j1", T(2025, 5, 1, 8), end, status, rows, None, None, None)


def test_run_states_end_snapshot_wins(spark, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    # made-up run-log snapshots
    _write(spark, [_snap("e1", "RUNNING"), _snap("e2", "RUNNING")], jobs.RUN_SCHEMA, src, "f1")
    _write(spark, [_snap("e1", "SUCCESS", T(2025, 5, 1, 9), 10)], jobs.RUN_SCHEMA, src, "f2")
    _write(spark, [_snap("e1", "RUNNING"), _snap("e1", "SUCCESS", T(2025, 5, 1, 9), 10)], jobs.RUN_SCHEMA, src, "f3")
    jobs.stream_run_states(spark, src + "/*", out, ck, max_files=1, compact_every=2).awaitTermination()
    got = {r["execution_id"]: r for r in jobs.run_state_table(spark, out).current().collect()}
    assert got["e1"]["status"] == "SUCCESS" and got["e1"]["rows_processed"] == 10
    assert got["e2"]["status"] == "RUNNING" and got["e2"]["completed_at"] is None
    batch = run_state(spark.read.schema(jobs.RUN_SCHEMA).parquet(src + "/*"))
    assert sorted(map(repr, batch.collect())) == sorted(map(repr, jobs.run_state_table(spark, out).current().collect()))


def _order(oid, status, ingested):
    return (oid, 1, 1, dt.date(2025, 1, 1), "2025-01-01", 1, None, "1.00", None, "card", "addr", status, ingested)


def test_order_upsert_ignores_older_late_versions(spark, scratch):
    src, out, aside, ck = (os.path.join(scratch, x) for x in ("src", "out", "aside", "ck"))
    # made-up order deliveries
    _write(spark, [_order(1, "Pending", T(2025, 1, 1)), _order(None, "Lost", T(2025, 1, 1))], jobs.ORDER_SCHEMA, src, "f1")
    _write(spark, [_order(1, "Shipped", T(2025, 1, 5))], jobs.ORDER_SCHEMA, src, "f2")
    _write(spark, [_order(1, "Cancelled", T(2025, 1, 3)), _order(2, "New", T(2025, 1, 4))], jobs.ORDER_SCHEMA, src, "f3")
    jobs.stream_order_upsert(spark, src + "/*", out, aside, ck, max_files=1).awaitTermination()
    got = {r["order_id"]: r["order_status"] for r in jobs.order_table(spark, out).current().collect()}
    assert got == {1: "Shipped", 2: "New"}
    assert appended_rows(spark, aside).count() == 1


def test_rows_set_aside_keep_repeats_and_count_a_replayed_batch_once(spark, scratch):
    rows = spark.createDataFrame([(None, "x"), (None, "x"), (None, "y")], "order_id long, note string")
    for batch, attempt in ((0, "a"), (0, "b"), (1, "c")):
        rows.write.parquet(f"{scratch}/aside/batch_id={batch}/attempt_id={attempt}")
    notes = lambda **k: sorted(r["note"] for r in appended_rows(spark, f"{scratch}/aside", **k).collect())
    assert notes() == ["x"] * 4 + ["y"] * 2
    assert notes(reruns=True) == ["x", "x", "y"]


def test_results_that_arrive_weeks_late_are_counted(spark, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    _write(spark, [_result("r1", T(2025, 3, 30))], jobs.RESULT_SCHEMA, src, "f1")
    _write(spark, [_result("r2", T(2025, 3, 1))], jobs.RESULT_SCHEMA, src, "f2")
    for _ in range(2):
        jobs.stream_check_trend(spark, src + "/*", out, ck, max_files=1).awaitTermination()
    assert jobs.daily_counts(spark, out).count() == 2


def test_trailing_window_reports_include_the_bound(spark):
    as_of = T(2025, 7, 1)
    rows = [_result("a", T(2025, 6, 30, 0, 0, 0)), _result("b", T(2025, 6, 29, 23, 59, 59)),
            _result("a", T(2025, 6, 30, 0, 0, 0)), _result("c", T(2025, 7, 2))]
    df = spark.createDataFrame(rows, jobs.RESULT_SCHEMA)
    assert reports.checks_last_24h(df, as_of).first()["result_count"] == 2


def test_order_quality_counts_a_replayed_batch_once(spark, scratch):
    source = f"{scratch}/orders"
    schema = jobs.ORDER_SCHEMA
    day = lambda d: dt.datetime(2025, 1, d, 23, 59)

    def deliver(*rows):
        full = [(order, None, None, None, date, quantity, None, None, None, None, None, None, at) for order, date, quantity, at in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(source)

    rules = spark.createDataFrame(
        [("a", "raw_orders", "quantity", "NULL_CHECK", None), ("b", "raw_orders", "date_string", "PATTERN_CHECK", '{"pattern": "^2025"}'),
         ("c", "raw_orders", "order_id", "DUPLICATE_CHECK", None)],
        "check_id string, table_name string, column_name string, check_type string, check_parameters string").selectExpr(
        "*", "check_id as check_name", "cast(null as string) as severity", "true as is_active", "cast(null as timestamp_ntz) as created_at")
    run = lambda: jobs.stream_order_quality(spark, source, rules, f"{scratch}/out", f"{scratch}/progress", compact_every=2).awaitTermination()
    read = lambda: sorted(tuple(r) for r in jobs.daily_quality(spark, f"{scratch}/out").collect())
    deliver((1, "2025-01-01", None, day(1)), (1, "2025-01-01", None, day(1)), (2, "x", 3, day(2)))
    run()
    first = [(dt.date(2025, 1, 1), "a", 2, 2, 100.0), (dt.date(2025, 1, 1), "b", 2, 0, 0.0),
             (dt.date(2025, 1, 2), "a", 1, 0, 0.0), (dt.date(2025, 1, 2), "b", 1, 1, 100.0)]
    assert read() == first
    table = jobs.quality_table(spark, f"{scratch}/out")
    again = spark.read.parquet(f"{table.changes_path}/batch_id=0").drop("attempt_id")
    table.write_batch(again, 0)  # what a batch leaves that is replayed after a stop
    assert read() == first
    deliver((3, "2025-01-01", None, day(2)), (4, None, 1, day(1)))
    run()
    assert read() == [(dt.date(2025, 1, 1), "a", 3, 2, 66.67), (dt.date(2025, 1, 1), "b", 3, 0, 0.0),
                      (dt.date(2025, 1, 2), "a", 2, 1, 50.0), (dt.date(2025, 1, 2), "b", 2, 1, 50.0)]
