"""Which rules does each row fail?"""

from tablesmith.operators.checks import Rule, evaluate_rules, row_verdicts
from tablesmith.plans.quality_jobs import quarantine_failed_rows
from tablesmith.sources.tables import TableStore

RULES = [Rule("f", "PATTERN_CHECK", "name", pattern="^[a-z]+$"), Rule("a", "NULL_CHECK", "name"), Rule("b", "DUPLICATE_CHECK", "name"),
         Rule("c", "UNIQUENESS_CHECK", "name"), Rule("d", "UNIQUENESS_CHECK"), Rule("e", "RANGE_CHECK", "n", 0, 10)]
ROWS = [("x", 1), ("x", 1), ("x", 11), (None, 5), (None, 5), ("X", None), ("y", 10), (None, -1)]
EXPECTED = [("x", 1, ["b", "c", "d"])] * 2 + [("x", 11, ["b", "c", "e"])] + [(None, 5, ["a", "b", "d"])] * 2 + [
    ("X", None, ["f"]), ("y", 10, []), (None, -1, ["a", "b", "e"])]


def test_every_row_gets_the_rules_it_fails(spark):
    df = spark.createDataFrame(ROWS, "name string, n int")
    found = [tuple(row) for row in row_verdicts(df, RULES).collect()]
    assert sorted(found, key=str) == sorted(EXPECTED, key=str)
    counts = {r.check_id: r.records_failed for r in evaluate_rules(df, RULES).collect()}
    for rule in RULES:
        if rule.check_type != "DUPLICATE_CHECK":  # as a count, it leaves out the first row of each value
            assert counts[rule.check_id] == sum(rule.check_id in row[2] for row in found)
    assert row_verdicts(df, []).where("size(failed_checks) > 0").count() == 0


def test_passed_and_quarantined_rows_are_the_source(spark, scratch):
    store = TableStore(spark, [], write_dir=scratch)
    store.replace(spark.createDataFrame(ROWS, "name string, n int"), "things")
    rules = spark.createDataFrame(
        [(r.check_id, "rule", "things", r.column_name, r.check_type, '{"pattern": "^[a-z]+$", "min_value": 0, "max_value": 10}', None, None)
         for r in RULES] + [("g", "rule", "things", "gone", "NULL_CHECK", None, None, True), ("h", "rule", "things", "n", "NULL_CHECK", None, None, False)],
        "check_id string, check_name string, table_name string, column_name string, check_type string, check_parameters string, "
        "severity string, is_active boolean").selectExpr("*", "cast(null as timestamp_ntz) as created_at")
    run = quarantine_failed_rows(store, rules, "things", "good", "bad")
    assert [tuple(r) for r in run.passed.collect()] == [("y", 10)]
    assert sorted([tuple(r) for r in run.failed.collect()], key=str) == sorted([r for r in EXPECTED if r[2]], key=str)
    assert [(r.check_id, r.reason) for r in run.skipped.collect()] == [("g", "column 'gone' does not exist")]
    assert store.read("good").count() + store.read("bad").count() == len(ROWS)
