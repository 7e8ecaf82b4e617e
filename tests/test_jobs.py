import datetime as dt
import os
from glob import glob

import pytest
from pyspark.sql import functions as F
from tablesmith.plans import cleaning_jobs, customers, orders, profile_jobs, quality_jobs, standard
from tablesmith.sources.logs import read_log
from tablesmith.sources.tables import TableStore
from tests.compare import rows_of


@pytest.fixture()
def store(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    # made-up source tables
    spark.createDataFrame(
        [(1, "a@x.org", "US"), (2, "a@x.org", None), (3, None, "UK"), (4, None, None), (5, "b@x.org", "UK")],
        "id BIGINT, email STRING, country STRING").write.parquet(os.path.join(src, "people.parquet"))
    return TableStore(spark, [src], write_dir=os.path.join(scratch, "out"))


def test_dedup_job_counts_and_target_is_source(store):
    out = cleaning_jobs.deduplicate_table(store, "people", "people", ["email"])
    assert (out.rows_before, out.rows_after, out.duplicates_removed) == (5, 3, 2)
    assert store.read("people").count() == 3
    again = cleaning_jobs.deduplicate_table(store, "people", "people", ["email"])
    assert (again.rows_before, again.rows_after) == (3, 3)


def test_clean_nulls_job_strategies(store):
    drop = cleaning_jobs.clean_null_values(store, "people", "t1", "DROP", ["country"])
    assert (drop.rows_after, drop.rows_affected) == (3, 2)
    mode = cleaning_jobs.clean_null_values(store, "people", "t2", "FILL_MODE", ["country"])
    assert mode.rows_affected == 2
    assert {r["country"] for r in store.read("t2").collect()} == {"US", "UK"}
    with pytest.raises(ValueError):
        cleaning_jobs.clean_null_values(store, "people", "t3", "AVERAGE")
    with pytest.raises(ValueError):
        cleaning_jobs.clean_null_values(store, "people", "t3", "DROP", ["missing"])


def _jobs(spark, store, rows):
    schema = ("job_id STRING, job_name STRING, source_table STRING, target_table STRING, "
              "transformation_type STRING, transformation_config STRING, schedule STRING, is_active BOOLEAN, "
              "last_run TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ")
    store.replace(spark.createDataFrame(rows, schema), "cleaning_jobs")


def test_execute_job_success_failure_and_unknown(spark, store, scratch):
    now = dt.datetime(2025, 1, 1)
    _jobs(spark, store, [
        ("ok", "std", "people", "people", "STANDARDIZE", '{"column_name": "email", "operation": "UPPERCASE"}',
         None, False, None, now),
        ("bad", "std", "people", "people", "STANDARDIZE", '{"column_name": "id", "operation": "UPPERCASE"}',
         None, True, None, now),
    ])
    log = os.path.join(scratch, "runs")
    before = rows_of(store.read("people"))
    failed = cleaning_jobs.execute_cleaning_job(store, "bad", log).first()
    assert failed["status"] == "FAILED" and "not text" in failed["error_message"]
    assert failed["rows_processed"] is None
    assert rows_of(store.read("people")) == before  # target untouched
    ok = cleaning_jobs.execute_cleaning_job(store, "ok", log).first()
    assert (ok["status"], ok["rows_processed"], ok["rows_affected"]) == ("SUCCESS", 5, 3)
    assert {r["email"] for r in store.read("people").collect()} == {"A@X.ORG", None, "B@X.ORG"}
    runs = read_log(spark, log).collect()
    assert sorted(r["status"] for r in runs) == ["FAILED", "RUNNING", "RUNNING", "SUCCESS"]
    jobs = {r["job_id"]: r["last_run"] for r in cleaning_jobs.stored_jobs(store, log).collect()}
    assert jobs["ok"] == ok["completed_at"] and jobs["bad"] == failed["completed_at"]
    with pytest.raises(KeyError):
        cleaning_jobs.execute_cleaning_job(store, "nope", log)
    assert read_log(spark, log).count() == 4


def test_jobs_that_end_together_both_show_their_last_run(spark, store, scratch):
    from concurrent.futures import ThreadPoolExecutor
    now = dt.datetime(2025, 1, 1)
    _jobs(spark, store, [(name, name, "people", f"clean_{name}", "DEDUPLICATE", '{"key_columns": ["id"]}', None, True, None, now)
                         for name in ("a", "b", "c", "never")])
    log = os.path.join(scratch, "runs")
    with ThreadPoolExecutor(3) as pool:
        ends = {row["job_id"]: row["completed_at"] for row in
                pool.map(lambda name: cleaning_jobs.execute_cleaning_job(store, name, log).first(), ["a", "b", "c"])}
    assert {r["job_id"]: r["last_run"] for r in cleaning_jobs.stored_jobs(store, log).collect()} == {**ends, "never": None}


def test_running_all_jobs_reads_their_definitions_once(spark, scratch, monkeypatch):
    # made-up source table and jobs
    spark.createDataFrame([(1, "a", None), (1, None, "b"), (2, "c", "d")], "id BIGINT, x STRING, y STRING").write.parquet(f"{scratch}/people.parquet")
    jobs = TableStore(spark, [scratch], write_dir=os.path.join(scratch, "out"))
    _jobs(spark, jobs, [(name, name, "people", "clean", "DEDUPLICATE", config, None, True, None, dt.datetime(2025, 1, day))
                        for day, (name, config) in enumerate([("a", '{"key_columns": ["id"]}'), ("b", "{}"), ("c", '{"key_columns": ["x"]}')], 1)])
    jobs.read("cleaning_jobs").write.parquet(f"{scratch}/cleaning_jobs.parquet")
    opened, read = [], TableStore.read
    monkeypatch.setattr(TableStore, "read", lambda self, name: opened.append(name) or read(self, name))
    finals = standard.execute_cleaning_job(spark, scratch)
    assert finals.rdd.getNumPartitions() <= 3  # a task for each row at most
    assert [(r["job_id"], r["status"], r["rows_affected"]) for r in finals.collect()] == [("a", "SUCCESS", 1), ("b", "FAILED", None), ("c", "SUCCESS", 0)]
    assert opened == ["people", "people"]


def test_dedup_job_keeps_rows_whole(spark, store):
    # made-up rows whose gaps could be filled from each other
    rows = [(1, "a", None), (1, None, "b"), (1, None, None)]
    store.replace(spark.createDataFrame(rows, "id BIGINT, x STRING, y STRING"), "gaps")
    cleaning_jobs.deduplicate_table(store, "gaps", "whole", ["id"])
    assert [tuple(r) in rows for r in store.read("whole").collect()] == [True]


def test_run_checks_appends_and_reports_skips(spark, store, scratch):
    schema = ("check_id STRING, check_name STRING, table_name STRING, column_name STRING, check_type STRING, "
              "check_parameters STRING, severity STRING, is_active BOOLEAN, created_at TIMESTAMP_NTZ")
    # made-up rules
    rules = spark.createDataFrame([
        ("n", "email present", "people", "email", "NULL_CHECK", None, None, None, None),
        ("u", "rows unique", "people", "", "UNIQUENESS_CHECK", None, None, True, None),
        ("m", "missing column", "people", "nope", "NULL_CHECK", None, None, True, None),
        ("t", "missing table", "ghost", "x", "NULL_CHECK", None, None, True, None),
        ("off", "inactive", "people", "email", "NULL_CHECK", None, None, False, None),
    ], schema)
    log = os.path.join(scratch, "results")
    run = quality_jobs.run_checks(store, rules, log, execution_time=dt.datetime(2025, 5, 1))
    got = {r["check_id"]: r for r in run.results.collect()}
    assert set(got) == {"n", "u"}
    assert got["n"]["records_failed"] == 2 and got["n"]["table_name"] == "people"
    assert got["u"]["status"] == "PASSED"
    assert {r["check_id"] for r in run.skipped.collect()} == {"m", "t"}
    assert read_log(spark, log).count() == 2


def test_profile_job_replaces_only_its_table(spark, store):
    other = profile_jobs.profile_table_job(store, "people", sample_size=2,
                                           profiled_at=dt.datetime(2025, 1, 1))
    assert other.count() == 3
    store.replace(store.read("people").withColumnRenamed("id", "id2"), "people2")
    profile_jobs.profile_table_job(store, "people2", sample_size=2)
    kept = glob(f"{store.write_dir}/profile_store_fresh/table_name=people2/*")
    again = profile_jobs.profile_table_job(store, "people", sample_size=2)
    assert kept and glob(f"{store.write_dir}/profile_store_fresh/table_name=people2/*") == kept
    prof = profile_jobs.read_profiles(store)
    assert prof.where(F.col("table_name") == "people").count() == 3
    assert prof.where(F.col("table_name") == "people2").count() == 3
    assert again.first()["profiled_at"] != dt.datetime(2025, 1, 1)


ORDER_SCHEMA = "order_id BIGINT, date_string STRING, quantity INT, price STRING, ingested_at TIMESTAMP_NTZ"


def test_upsert_orders_is_rerunnable(spark, store):
    t = dt.datetime
    # made-up order deliveries
    first = spark.createDataFrame([(1, "2025-01-01", 1, "1.00", t(2025, 1, 1)), (2, "2025-01-02", 2, "n/a", t(2025, 1, 2)),
                                   (None, "2025-01-02", 1, "1.00", t(2025, 1, 3))], ORDER_SCHEMA)
    later = spark.createDataFrame([(1, "2025-01-01", 5, "1.00", t(2025, 1, 5)), (1, "2025-01-01", 9, "1.00", t(2024, 12, 1))],
                                  ORDER_SCHEMA)
    orders.upsert_orders(store, first, "clean", "aside", compact_every=2)
    res = orders.upsert_orders(store, later, "clean", "aside", compact_every=2)  # compacts here
    assert {r["order_id"]: r["quantity"] for r in res.table.collect()} == {1: 5, 2: 2}
    again = orders.upsert_orders(store, later, "clean", "aside", compact_every=2)
    assert rows_of(again.table) == rows_of(res.table)
    assert again.set_aside.count() == 1
    older = spark.createDataFrame([(2, "2025-01-02", 7, "1.00", t(2024, 1, 1))], ORDER_SCHEMA)
    final = orders.upsert_orders(store, older, "clean", "aside", compact_every=2)
    assert {r["order_id"]: r["quantity"] for r in final.table.collect()} == {1: 5, 2: 2}


def test_email_dedup_keeps_smallest_id(spark, store):
    rep = customers.dedup_customers_by_email(store, "people", "by_email", id_column="id")
    assert (rep.rows_before, rep.rows_after, rep.removed) == (5, 2, 3)
    assert {r["email"]: r["id"] for r in rep.table.collect()} == {"a@x.org": 1, "b@x.org": 5}
