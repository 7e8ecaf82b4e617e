"""Versions of orders, and formats of text, over small made-up rows."""

import datetime as dt

from tablesmith.operators.formats import text_formats
from tablesmith.plans.order_history import add_to_order_history
from tablesmith.sources.tables import TableStore

SCHEMA = "order_id long, order_status string, ingested_at timestamp_ntz"


def day(n):
    return n and dt.datetime(2025, 1, n)


def test_history_is_the_same_in_whatever_portions_rows_come(spark, scratch):
    # Order 1 is new, paid, paid again, new again; the row of day 3 parts two equal states.
    rows = [(1, "new", 1), (1, "paid", 2), (1, "lost", 3), (1, "paid", 4), (1, "paid", 5), (1, "new", 6), (1, "a", 6),
            (2, None, 1), (2, None, 2), (2, "x", 3), (2, "x", 3), (None, "new", 1), (None, "new", 1)]
    rows = [(i, s, day(t)) for i, s, t in rows]
    expected = {(1, "new", 1, 2), (1, "paid", 2, 3), (1, "lost", 3, 4), (1, "paid", 4, 6), (1, "new", 6, None), (2, None, 1, 3), (2, "x", 3, None)}
    late = [r for r in rows if r[1] == "lost"]
    rest = [r for r in rows if r[1] != "lost"]
    for at, portions in enumerate(([rows], [rest, late, rest], [rows[6:], rows[:6]])):
        store = TableStore(spark, [], write_dir=f"{scratch}/{at}")
        for portion in portions:
            found = add_to_order_history(store, spark.createDataFrame(portion, SCHEMA), "history", "states", "aside")
        found = [tuple(r) for r in found.collect()]
        assert len(found) == len(expected) and set(found) == {(i, s, day(a), day(b)) for i, s, a, b in expected}
        assert store.read("aside").count() == 1


def test_versions_leave_no_gap_in_an_empty_or_single_history(spark, scratch):
    store = TableStore(spark, [], write_dir=scratch)
    assert add_to_order_history(store, spark.createDataFrame([], SCHEMA), "history", "states", "aside").count() == 0
    one = add_to_order_history(store, spark.createDataFrame([(7, "new", day(1))], SCHEMA), "history", "states", "aside")
    assert [tuple(r) for r in one.collect()] == [(7, "new", day(1), None)]


def test_formats_keep_everything_but_letters_and_digits(spark):
    values = ["2025-3-4", "2024-1-1", " Zoë.Bram7@example.com", "", None, "\t", "ÀB c"]
    table = spark.createDataFrame([(v, 1, None) for v in values], "`a b` string, n int, empty string")
    found = {r.format: (r.row_count, r.percentage, r.example) for r in text_formats({"t": table}).collect()}
    assert found == {"9999-9-9": (2, 33.33, "2024-1-1"), " A.A9@A.A": (1, 16.67, values[2]), "": (1, 16.67, ""), "\t": (1, 16.67, "\t"),
                     "A A": (1, 16.67, "ÀB c")}
