"""Plan shape: the operators stay in the JVM, share scans and push work down."""

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesmith.functions.numbers import pct
from tablesmith.operators import checks, reports
from tablesmith.plans import standard
from tests.plan_text import plan_text


def _raw(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "raw_orders.parquet"))


def test_scans_do_not_grow_with_count_style_rules(spark, data_root):
    df = _raw(spark, data_root)
    few = [checks.Rule("a", "NULL_CHECK", "quantity")]
    many = few + [checks.Rule(str(i), "RANGE_CHECK", "quantity", 0, i) for i in range(20)] + \
        [checks.Rule("p", "PATTERN_CHECK", "date_string", pattern="^[0-9]")]

    def scans(rules):
        text = plan_text(checks.evaluate_rules(df, rules))
        return len([ln for ln in text.splitlines() if ln.startswith("(") and "Scan parquet" in ln])

    assert scans(few) == scans(many) == 1


def test_time_filters_reach_the_scan(spark, data_root):
    results = spark.read.parquet(os.path.join(data_root, "sf0.01", "check_results.parquet"))
    plan = plan_text(reports.checks_last_24h(results, standard.REPORT_AS_OF))
    assert "PushedFilters: [IsNotNull(execution_time), GreaterThanOrEqual(execution_time" in plan
    assert "ReadSchema: struct<result_id:string,execution_time:timestamp_ntz>" in plan


def test_definitions_are_broadcast(spark, data_root):
    plan = plan_text(standard.check_kpis(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


PAIRS = st.lists(st.tuples(st.integers(min_value=0, max_value=10**12), st.integers(min_value=0, max_value=10**12)),
                 min_size=1, max_size=200)


@settings(max_examples=15, deadline=None)
@given(PAIRS, st.lists(st.integers(min_value=1, max_value=4000), min_size=1, max_size=50))
def test_pct_is_exact_half_up(spark_session_for_property, pairs, small):
    # small denominators make exact ties (such as 23 of 4,000) likely
    pairs = pairs + [(k % (d + 1), d) for k, d in enumerate(small)]
    got = spark_session_for_property.createDataFrame(pairs, "n LONG, d LONG").select(
        "n", "d", pct(F.col("n"), F.col("d")).alias("p")).collect()
    for row in got:
        n, d = row["n"], row["d"]
        if d == 0:
            assert row["p"] is None
        else:
            exact = (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert row["p"] == float(exact), (n, d)
