from decimal import Decimal

from pyspark.sql import functions as F

from tablesmith.operators import checks
from tablesmith.sources import definitions
from tests.plan_text import plan_text

EMAILS = [(1, "a@x.org"), (2, "a@x.org"), (3, "A@x.org"), (4, None), (5, "b@x.org"),
          (6, "a@x.org"), (7, None), (8, "b@x.org ")]


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def _emails(spark):
    return spark.createDataFrame(EMAILS, "id INT, email STRING")


def test_null_check(spark):
    r = _one(checks.check_null(_emails(spark), "email"))
    assert (r["status"], r["records_checked"], r["records_failed"], r["failure_rate"]) == ("FAILED", 8, 2, 25.0)
    assert r["details"] == '{"message":"2 rows with no value"}'


def test_duplicate_check_counts_every_null(spark):
    # 8 rows, 4 distinct non-NULL emails: 4 failures (two repeats and two NULLs)
    r = _one(checks.check_duplicate(_emails(spark), "email"))
    assert r["records_failed"] == 4 and r["failure_rate"] == 50.0


def test_uniqueness_check_counts_every_copy(spark):
    r = _one(checks.check_uniqueness(_emails(spark), "email"))
    assert r["records_failed"] == 3  # the three a@x.org rows; case and spaces matter


def test_uniqueness_of_whole_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "x"), (2, "x"), (3, "y")], "a INT, b STRING")
    r = _one(checks.check_uniqueness(df, None))
    assert r["records_failed"] == 5 and r["records_checked"] == 6


def test_range_check_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(Decimal("0.00"),), (Decimal("2000.00"),), (Decimal("2000.01"),),
                                (Decimal("-0.01"),), (None,)], "v DECIMAL(10,2)")
    r = _one(checks.check_range(df, "v", 0, 2000))
    assert r["records_failed"] == 2 and r["status"] == "FAILED"


def test_pattern_check(spark):
    df = spark.createDataFrame([("2025-03-04",), (" 2025-03-04",), ("2025/03/04",), ("2025-3-4",),
                                ("",), ("2025-02-30",), (None,)], "d STRING")
    r = _one(checks.check_pattern(df, "d", r"^\d{4}-\d{2}-\d{2}$"))
    assert r["records_failed"] == 4


def test_empty_table_passes_with_null_rate(spark):
    r = _one(checks.check_null(spark.createDataFrame([], "email STRING"), "email"))
    assert (r["status"], r["records_checked"], r["failure_rate"]) == ("PASSED", 0, None)


def test_rules_share_one_scan(spark):
    df = _emails(spark)
    rules = [checks.Rule("n", "NULL_CHECK", "email"), checks.Rule("r", "RANGE_CHECK", "id", 1, 6),
             checks.Rule("p", "PATTERN_CHECK", "email", pattern="@x\\.org$")]
    plan = plan_text(checks.evaluate_rules(df, rules))
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan" in line]
    assert len(scans) == 1
    got = {r["check_id"]: r["records_failed"] for r in checks.evaluate_rules(df, rules).collect()}
    assert got == {"n": 2, "r": 2, "p": 1}


def test_unknown_rules_are_reported(spark):
    df = _emails(spark)
    assert "does not exist" in checks.rule_problem(df, checks.Rule("x", "NULL_CHECK", "nope"))
    assert "not numeric" in checks.rule_problem(df, checks.Rule("x", "RANGE_CHECK", "email"))
    assert "unknown" in checks.rule_problem(df, checks.Rule("x", "null_check", "email"))


RULE_SCHEMA = ("check_id STRING, check_name STRING, table_name STRING, column_name STRING, check_type STRING, "
               "check_parameters STRING, severity STRING, is_active BOOLEAN, created_at TIMESTAMP_NTZ")


def test_load_check_rules_defaults_and_quarantine(spark):
    # made-up rule definitions, including malformed ones
    rows = [
        ("1", "ok range", "t", "v", "RANGE_CHECK", '{"min_value": 1}', None, None, None),
        ("2", "text bound", "t", "v", "RANGE_CHECK", '{"min_value": "abc"}', "INFO", True, None),
        ("3", "bad regex", "t", "v", "PATTERN_CHECK", '{"pattern": "([a-z"}', "INFO", True, None),
        ("4", "no pattern", "t", "v", "PATTERN_CHECK", "{}", "INFO", True, None),
        ("5", "wrong case", "t", "v", "null_check", None, "INFO", True, None),
        ("6", "table level", "t", "", "UNIQUENESS_CHECK", None, "ERROR", False, None),
        ("7", "no column", "t", "", "NULL_CHECK", None, "ERROR", True, None),
        ("8", "broken json", "t", "v", "NULL_CHECK", "{not json", "ERROR", True, None),
        ("9", "good pattern", "t", "v", "PATTERN_CHECK", '{"pattern": "^\\\\d+$"}', "ERROR", True, None),
    ]
    valid, rejected = definitions.load_check_rules(spark.createDataFrame(rows, RULE_SCHEMA))
    v = {r["check_id"]: r for r in valid.collect()}
    assert set(v) == {"1", "6", "9"}
    assert (v["1"]["min_value"], v["1"]["max_value"], v["1"]["severity"], v["1"]["is_active"]) == (1.0, 100.0, "WARNING", True)
    assert v["6"]["column_name"] is None and v["6"]["min_value"] is None
    assert v["9"]["pattern"] == "^\\d+$"
    reasons = {r["check_id"]: r["reject_reason"] for r in rejected.collect()}
    assert set(reasons) == {"2", "3", "4", "5", "7", "8"}
    assert "regular expression" in reasons["3"] and "number" in reasons["2"]


JOB_SCHEMA = ("job_id STRING, job_name STRING, source_table STRING, target_table STRING, transformation_type STRING, "
              "transformation_config STRING, schedule STRING, is_active BOOLEAN, last_run TIMESTAMP_NTZ, "
              "created_at TIMESTAMP_NTZ")


def test_load_cleaning_jobs(spark):
    # made-up job definitions, including malformed ones
    rows = [
        ("1", "d", "s", "t", "DEDUPLICATE", '{"key_columns": ["a", "b"]}', None, None, None, None),
        ("2", "d", "s", "t", "DEDUPLICATE", '{"key_columns": []}', None, True, None, None),
        ("3", "n", "s", "t", "CLEAN_NULLS", '{"strategy": "FILL_MEAN", "columns": null}', None, True, None, None),
        ("4", "n", "s", "t", "CLEAN_NULLS", '{"strategy": "AVERAGE"}', None, True, None, None),
        ("5", "x", "s", "t", "STANDARDIZE", '{"column_name": "c", "operation": "TITLECASE"}', None, True, None, None),
        ("6", "x", "s", "t", "STANDARDIZE", '{"column_name": "c", "operation": "TRIM"}', "0 * * * *", False, None, None),
        ("7", "x", "s", "t", "STANDARDIZE", '{"column_name": "c", "oper', None, True, None, None),
        ("8", "x", "s", "t", "MERGE", "{}", None, True, None, None),
        ("9", "x", "s", "t", "CLEAN_NULLS", None, None, True, None, None),
    ]
    valid, rejected = definitions.load_cleaning_jobs(spark.createDataFrame(rows, JOB_SCHEMA))
    v = {r["job_id"]: r for r in valid.collect()}
    assert set(v) == {"1", "3", "6"}
    assert v["1"]["key_columns"] == ["a", "b"] and v["1"]["is_active"] is True
    assert v["3"]["strategy"] == "FILL_MEAN" and v["3"]["columns"] is None
    assert v["6"]["operation"] == "TRIM" and v["6"]["key_columns"] is None
    assert {r["job_id"] for r in rejected.collect()} == {"2", "4", "5", "7", "8", "9"}


def test_check_columns_keep_partial_aggregation(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("k"))
    plan = plan_text(checks.evaluate_rules(df, [checks.Rule("u", "UNIQUENESS_CHECK", "k")]))
    assert "partial_count" in plan and "Python" not in plan


def test_run_quality_checks_operator(spark):
    import datetime as dt

    rules = spark.createDataFrame([
        ("n", "email present", "people", "email", "NULL_CHECK", None, None, None, None),
        ("x", "bad column", "people", "nope", "NULL_CHECK", None, None, True, None),
        ("o", "other table", "other", "email", "NULL_CHECK", None, None, True, None),
    ], RULE_SCHEMA)
    when = dt.datetime(2025, 5, 1)
    results, skipped = checks.run_quality_checks(_emails(spark), rules, "people", when)
    rows = results.collect()
    assert [(r["check_id"], r["records_failed"], r["execution_time"]) for r in rows] == [("n", 2, when)]
    assert [s[0] for s in skipped] == ["x"]
    assert definitions.load_definitions(rules, "rules")[0].count() == 3


def test_append_results_stamps_ids_and_time(spark, scratch):
    import datetime as dt

    from tablesmith.sources.logs import append_results, read_log

    rows = spark.createDataFrame([("c1", "PASSED"), ("c2", "FAILED")], "check_id STRING, status STRING")
    when = dt.datetime(2025, 6, 1, 12)
    out = append_results(rows, scratch + "/log", "result_id", "execution_time", when).collect()
    assert len({r["result_id"] for r in out}) == 2 and {r["execution_time"] for r in out} == {when}
    assert read_log(spark, scratch + "/log").count() == 2


def test_rules_on_uncomparable_columns_are_reported(spark):
    df = spark.createDataFrame([({"a": 1}, 1)], "m MAP<STRING,INT>, i INT")
    assert "cannot be compared" in checks.rule_problem(df, checks.Rule("u", "UNIQUENESS_CHECK", None))
    assert "cannot be compared" in checks.rule_problem(df, checks.Rule("d", "DUPLICATE_CHECK", "m"))
    assert checks.rule_problem(df, checks.Rule("n", "NULL_CHECK", "m")) is None
