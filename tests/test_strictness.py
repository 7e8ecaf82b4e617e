"""Hand-made cases for parsing, rounding and jobs that must refuse rather than guess."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tablesmith.functions.numbers import mean_of_hundredths
from tablesmith.functions.text import decimal_text_value, strict_json
from tablesmith.operators import cleaning, reports
from tablesmith.operators.run_log import joined_results
from tablesmith.plans import cleaning_jobs
from tablesmith.plans.custom_sql import materialize_sql
from tablesmith.sources.definitions import validate_cleaning_jobs
from tablesmith.sources.inventory import table_inventory
from tablesmith.sources.tables import TableStore
from tests.plan_text import plan_text


def test_only_whole_json_and_plain_numbers_are_read(spark):
    texts = ['{"message": "x"}', ' {"message": "x"} ', "{'message': 'x'}", '{"message": "x"} junk', '{"message": "x"}, 1', '{"message": "x"}] junk', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "details string")
    assert [r[0] for r in cleaning.flatten_json(df, "details", "message string").collect()] == ["x", "x"] + [None] * 6
    assert [r[0] for r in df.select(strict_json(F.col("details")).isNotNull()).collect()] == [True, True] + [False] * 6
    prices = spark.createDataFrame([("12.34",), (" 12.34 ",), ("12.34\n",)], "p string")
    assert [r[0] is not None for r in prices.select(decimal_text_value(F.col("p"))).collect()] == [True, True, False]


def test_means_round_half_up_exactly(spark):
    rates = [49.75, 49.76] * 4
    df = spark.createDataFrame([(r,) for r in rates], "r double")
    assert df.select(mean_of_hundredths(F.col("r"))).first()[0] == 49.76
    assert df.where("r < 0").select(mean_of_hundredths(F.col("r"))).first()[0] is None


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_mode_of_timestamps_in_any_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    df = spark.sql("select * from values (timestamp_ntz'2025-01-01 05:00:00'), (null) as t(at)")
    assert {r[0] for r in cleaning.fill_mode(df).select(F.col("at").cast("string")).collect()} == {"2025-01-01 05:00:00"}
    monkeypatch.undo()
    time.tzset()


JOB = "job_id string, job_name string, source_table string, target_table string, transformation_type string, transformation_config string, schedule string, is_active boolean, last_run timestamp_ntz, created_at timestamp_ntz"


def test_a_job_with_a_malformed_column_list_fails_and_writes_nothing(spark, scratch):
    configs = ['{"strategy": "DROP", "columns": "email"}', '{"strategy": "DROP", "columns": ["email"]}', '{"strategy": "DROP", "columns": null}',
               '{"strategy": "DROP", "columns": [1]}', "[1]", '{"strategy": "DROP", "columns": []}']
    jobs = spark.createDataFrame([(str(i), "n", "people", f"out{i}", "CLEAN_NULLS", c, None, True, None, dt.datetime(2025, 1, 1)) for i, c in enumerate(configs)], JOB)
    reasons = [r["reject_reason"] is None for r in validate_cleaning_jobs(jobs).orderBy("job_id").collect()]
    assert reasons == [False, True, True, False, False, True]
    jobs.write.parquet(f"{scratch}/in/cleaning_jobs.parquet")
    spark.createDataFrame([("a@b.c", None), (None, "x"), ("d@e.f", "y")], "email string, name string").write.parquet(f"{scratch}/in/people.parquet")
    store = TableStore(spark, f"{scratch}/in", f"{scratch}/out")
    first = cleaning_jobs.execute_cleaning_job(store, "0", f"{scratch}/log").first()
    assert first["status"] == "FAILED" and not store.exists("out0")
    second = cleaning_jobs.execute_cleaning_job(store, "1", f"{scratch}/log").first()
    assert (second["status"], second["rows_processed"], second["rows_affected"]) == ("SUCCESS", 3, 1)


def test_custom_sql_runs_queries_only_and_leaves_no_views(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in/numbers.parquet")
    store = TableStore(spark, f"{scratch}/in", f"{scratch}/out")
    assert materialize_sql(store, "select id from numbers where id > 0 -- all", ["numbers"], "some").count() == 2
    assert not spark.catalog.tableExists("numbers")
    with pytest.raises(Exception):
        materialize_sql(store, "with n as (select 1) insert into numbers select * from n", ["numbers"], "other")


def test_tables_without_rows_have_a_size_and_a_time(spark, scratch):
    spark.range(0).write.parquet(f"{scratch}/empty")
    row = table_inventory(spark, {"empty": f"{scratch}/empty"}).first()
    assert row["row_count"] == 0 and row["bytes"] > 0 and row["created"] is not None


def test_catalog_tables_are_read_by_qualified_name(spark, scratch):
    name = "spark_catalog.default.people_for_test"
    spark.range(4).write.option("path", f"{scratch}/people").mode("overwrite").saveAsTable(name)
    try:
        assert TableStore(spark, scratch).read(name).count() == 4
    finally:
        spark.sql(f"drop table {name}")


def test_status_filter_reaches_the_scan_of_the_result_log(spark, data_root):
    log, rules = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("check_results", "check_rules"))
    plan = plan_text(reports.filter_check_results(joined_results(log, rules), statuses=["FAILED"]))
    assert "EqualTo(status,FAILED)" in plan
