"""Columns that refer to other tables' keys, and rules that profiles suggest."""

from tablesmith.operators.references import foreign_key_findings
from tablesmith.operators.suggestions import suggest_check_rules
from tests.plan_text import plan_text


def test_references_with_orphans(spark):
    people = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id long, grade string")
    visits = spark.createDataFrame([(1, 1, "a"), (1, 2, "A"), (2, 3, "a "), (9, 4, None), (None, 5, "b"), (9, 6, None)], "person long, no int, mark string")
    found = {tuple(row) for row in foreign_key_findings({"people": people, "visits": visits}).collect()}
    # "grade" is no key, "no" is of another type, and "mark" (4 values in 4 rows) is a key that one grade is found in.
    assert found == {("visits", "person", "people", "id", 66.67, 2), ("people", "grade", "visits", "mark", 100.0, 0)}


def test_references_on_odd_tables(spark):
    people = spark.createDataFrame([(1, "1"), (1, "1"), (None, None), (2, "")], "id int, code string")
    visits = spark.createDataFrame([("1", 1, ""), ("", 7, ""), (None, None, None)], "code string, person long, note string")
    found = foreign_key_findings({"people": people, "visits": visits})
    # Equal texts of different types are no match, and repeated rows make "people.code" no key.
    assert {tuple(row) for row in found.collect()} == {("people", "code", "visits", "code", 100.0, 0)}
    # Grouping into lists sorts all values once more before the shuffle and spills after it.
    assert "ObjectHashAggregate" not in plan_text(found)
    apart = foreign_key_findings({"people": people.select("id"), "visits": visits, "none": people.limit(0).select("id")})
    assert apart.collect() == [] and apart.columns == found.columns


def test_suggested_rules(spark):
    profiles = spark.createDataFrame([
        ("t", "id", "NUMBER", 10, 0, 10, "-1.5", "2e3"), ("t", "name", "TEXT", 10, 1, 9, "1", "9"), ("t", "n", "FLOAT", 10, 2, 3, "1", "NaN"),
        ("t", "none", "NUMBER", 4, 4, 0, None, None), ("t", "known", "NUMBER", 4, 0, 1, "7", "7")],
        "table_name string, column_name string, data_type string, row_count long, null_count long, distinct_count long, min_value string, "
        "max_value string").selectExpr("*", "timestamp_ntz'2025-01-01' as profiled_at", "column_name as profile_id")
    rules = spark.createDataFrame([("t", "known", "NULL_CHECK"), ("T", "id", "NULL_CHECK"), ("t", None, "NULL_CHECK")],
                                  "table_name string, column_name string, check_type string")
    assert {tuple(row) for row in suggest_check_rules(profiles, rules).collect()} == {
        ("t", "id", "NULL_CHECK", None, None), ("t", "id", "UNIQUENESS_CHECK", None, None), ("t", "id", "RANGE_CHECK", -1.5, 2000.0),
        ("t", "name", "UNIQUENESS_CHECK", None, None), ("t", "known", "RANGE_CHECK", 7.0, 7.0)}
