"""Orders are checked before they replace the published table."""

import uuid

import pytest

from tablesmith.plans.publishing import publish_checked_orders
from tablesmith.sources.tables import TableStore

ORDERS = ("order_id long, date_string string, quantity int, note string, day int")
RULES = ("check_id string, check_name string, table_name string, column_name string, check_type string, check_parameters string, "
         "severity string, is_active boolean")


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS).selectExpr("* except (day)", "timestampadd(day, day, timestamp_ntz'2025-01-01') as ingested_at")


def rules(spark, *rows):
    return spark.createDataFrame([(check, "rule", "raw_orders", column, kind, params, severity, True) for check, column, kind, params, severity in rows],
                                 RULES).selectExpr("*", "cast(null as timestamp_ntz) as created_at")


@pytest.fixture()
def database(spark):
    name = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_serious_failures_leave_the_target_as_it_is(spark, scratch, database):
    store = TableStore(spark, [], write_dir=scratch)
    source, target = f"{database}.raw", f"{database}.clean"
    first = [(1, "2025-01-02", None, "old", 1), (1, "2025-01-02", None, "new", 2), (2, "2025-1-2", 3, "", 1), (None, "2025-01-02", 3, "", 1), (3, "2025-01-03", 4, "", 1)]
    store.replace(orders(spark, first), source)
    assert spark.table(source).count() == 5
    known = rules(spark, ("a", "quantity", "NULL_CHECK", None, "ERROR"), ("b", "quantity", "RANGE_CHECK", '{"min_value": 1}', None),
                  ("c", "lost", "NULL_CHECK", None, "ERROR"))
    done = publish_checked_orders(store, known, source, target, "aside", f"{scratch}/log")
    assert done.published and [tuple(r) for r in done.rules.orderBy("check_id").collect()] == [
        ("a", "ERROR", 5, 2, 2, 0, False, True), ("b", "WARNING", 5, 2, 0, 1, False, True)]
    clean = [(1, 0, "new"), (3, 4, "")]
    published = lambda: sorted((r.order_id, r.quantity, r.note) for r in spark.table(target).collect())
    assert published() == clean
    assert sorted((r.order_id or 0, r.date_string) for r in store.read("aside").collect()) == [(0, "2025-01-02"), (2, "2025-1-2")]
    assert [r.check_id for r in done.skipped.collect()] == ["c"]

    store.replace(orders(spark, [(7, "2025-02-02", 500, "", 3)]), source)
    strict = rules(spark, ("d", "quantity", "RANGE_CHECK", None, "CRITICAL"))
    blocked = publish_checked_orders(store, strict, source, target, "aside", f"{scratch}/log")
    assert not blocked.published and [tuple(r) for r in blocked.rules.collect()] == [("d", "CRITICAL", 1, 1, 1, 1, True, False)]
    assert published() == clean
    assert publish_checked_orders(store, known, source, target, "aside", f"{scratch}/log").published
    assert published() == [(7, 500, "")]
    assert spark.read.parquet(f"{scratch}/log").count() == 5
