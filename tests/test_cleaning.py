import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import cleaning
from tablesmith.functions.columns import select_by_type
from tests.compare import rows_of

CUST = "customer_id BIGINT, email STRING, first_name STRING, country STRING, value DECIMAL(10,2)"
# made-up customer rows
CUSTOMERS = [
    (1, "ann@x.org", "Ann", "USA", Decimal("10.00")),
    (2, "ANN@x.org ", " Ann ", "usa", None),
    (3, None, "Bo\t", None, Decimal("0.00")),
    (3, None, "Bo\t", None, Decimal("0.00")),
    (4, "cé@x.org", "Çelik", " USA", Decimal("-5.50")),
    (None, "d@x.org", None, "USA", Decimal("1.25")),
]


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUST)


def test_deduplicate_groups_nulls_and_is_idempotent(customers):
    out = cleaning.deduplicate(customers, ["email"])
    assert out.columns == customers.columns
    assert out.count() == 5  # two NULL emails form one group
    again = cleaning.deduplicate(out, ["email"])
    assert rows_of(again) == rows_of(out)


def test_deduplicate_with_order_keeps_the_greatest(customers):
    out = cleaning.deduplicate(customers, ["country"], order_by=[F.col("customer_id")])
    got = {r["country"]: r["customer_id"] for r in out.collect()}
    assert got["USA"] == 1  # NULL ids sort lowest
    with pytest.raises(ValueError):
        cleaning.deduplicate(customers, [])


def test_deduplicate_stats(customers):
    r = cleaning.deduplicate_stats(customers, ["email", "country"]).first()
    assert (r["rows_before"], r["rows_after"], r["duplicates_removed"]) == (6, 5, 1)


def test_drop_nulls(customers, spark):
    assert cleaning.drop_nulls(customers, ["email", "country"]).count() == 4
    assert cleaning.drop_nulls_all(customers).count() == 2
    nan = spark.createDataFrame([(float("nan"),), (None,)], "f DOUBLE")
    assert cleaning.drop_nulls_all(nan).count() == 1


def test_fill_zero_keeps_types_and_skips_text(customers):
    out = cleaning.fill_zero(customers)
    assert out.dtypes == customers.dtypes
    rows = out.collect()
    assert sum(1 for r in rows if r["value"] is None) == 0
    assert sum(1 for r in rows if r["email"] is None) == 2


def test_fill_mean_rounds_half_up_to_scale(spark):
    df = spark.createDataFrame([(1, Decimal("0.01")), (2, Decimal("0.02")), (None, None), (2, None)],
                               "n INT, d DECIMAL(8,2)")
    means = cleaning.column_means(df)
    assert means["n"] == Decimal("2")       # 5 / 3 = 1.67 -> 2
    assert means["d"] == Decimal("0.02")    # 0.015 -> 0.02
    out = cleaning.fill_mean(df).collect()
    assert [r["n"] for r in out] == [1, 2, 2, 2]
    assert out[2]["d"] == Decimal("0.02")
    empty = spark.createDataFrame([(None,)], "x INT")
    assert cleaning.fill_mean(empty).first()["x"] is None


def test_fill_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s STRING")
    out = [r["s"] for r in cleaning.fill_mode(df, ["s"]).collect()]
    assert out[4] == "a"


def test_fill_constant(customers):
    out = cleaning.fill_constant(customers, {"country": "Unknown"}).collect()
    assert [r["country"] for r in out].count("Unknown") == 2


def test_standardize_operations(customers):
    def rows(df):
        return [r["first_name"] for r in df.collect()]

    assert rows(cleaning.standardize_trim(customers, "first_name"))[:3] == ["Ann", "Ann", "Bo\t"]
    assert rows(cleaning.standardize_upper(customers, "first_name"))[4] == "ÇELIK"
    assert rows(cleaning.standardize_remove_special(customers, "first_name"))[4] == "elik"
    up = cleaning.standardize_upper(customers, "first_name")
    assert up.columns == customers.columns
    assert rows_of(cleaning.standardize_upper(up, "first_name")) == rows_of(up)
    with pytest.raises(ValueError):
        cleaning.standardize(customers, "value", "UPPERCASE")
    with pytest.raises(ValueError):
        cleaning.standardize(customers, "email", "TITLECASE")


def test_full_unicode_case_mapping(spark):
    df = spark.createDataFrame([("straße",)], "s STRING")
    assert cleaning.standardize_upper(df, "s").first()["s"] == "STRASSE"


def test_normalize_email(customers):
    out = cleaning.normalize_email(customers, "email", keep=["customer_id"]).collect()
    assert [r["email"] for r in out] == ["ann@x.org", "ann@x.org", "cé@x.org", "d@x.org"]


def test_clean_numeric_and_cast(spark):
    # made-up raw price texts
    df = spark.createDataFrame([(1, 2, "12.34"), (2, None, " 5.5 "), (3, 3, "12,34"), (4, 1, "$1.00"),
                                (5, 1, "n/a"), (6, 1, ""), (7, 2, None), (8, 1, "99999999.995"), (9, 1, "1.005")],
                               "order_id BIGINT, quantity INT, price STRING")
    out = {r["order_id"]: r for r in cleaning.clean_numeric(df).collect()}
    assert out[1]["total"] == Decimal("24.68") and out[2]["quantity"] == 0 and out[2]["price"] == Decimal("5.50")
    assert all(out[i]["price"] == Decimal("0.00") for i in (3, 4, 5, 6, 7, 8))
    assert out[9]["price"] == Decimal("1.01")
    cast = {r["order_id"]: r["price"] for r in cleaning.cast_columns(df, {"price": "decimal(10,2)"}).collect()}
    assert cast[3] is None and cast[2] == Decimal("5.50")


def test_parse_dates_is_strict(spark):
    df = spark.createDataFrame([("2025-03-04",), ("2025-02-30",), ("2025-3-4",), (" 2025-03-04",),
                                ("2025/03/04",), ("not a date",), (None,), ("2024-02-29",)], "d STRING")
    out = [r["parsed"] for r in cleaning.parse_dates(df, "d", "parsed").collect()]
    assert out == [dt.date(2025, 3, 4), dt.date(2024, 2, 29)]


def test_map_categories(spark):
    df = spark.createDataFrame([("Tech",), ("ELECTRONICS",), (" Electronics",), ("apparel",), ("Groceries",),
                                (None,), ("Toys",)], "category STRING")
    out = [r["standardized_category"] for r in cleaning.map_categories(df).collect()]
    assert out == ["Electronics", "Electronics", "Other", "Clothing", "Food", "Other", "Other"]


def test_flatten_json(spark):
    df = spark.createDataFrame([("1", '{"message": "Found 3"}'), ("2", "not json"), ("3", None),
                                ("4", '{"other": 1}'), ("5", '["message"]')], "id STRING, details STRING")
    out = {r["id"]: r["message"] for r in cleaning.flatten_json(df, "details", "message STRING").collect()}
    assert out == {"1": "Found 3", "2": None, "3": None, "4": None, "5": None}


def test_select_by_type(customers):
    assert select_by_type(customers, "numeric").columns == ["customer_id", "value"]
    assert select_by_type(customers, "text").columns == ["email", "first_name", "country"]


def test_modes_of_all_columns_come_from_one_shuffle(spark):
    df = spark.createDataFrame([("b", 2, None, 1), ("a", 1, None, 1), ("a", None, None, 1), (None, 2, None, 2), ("b", 1, None, 2)],
                               "s string, n int, none string, whole int")
    assert cleaning.column_modes(df) == {"s": "a", "n": 1, "none": None, "whole": 1}
    assert cleaning.column_modes(df, incomplete_only=True) == {"s": "a", "n": 1, "none": None}
    assert sorted(tuple(r) for r in cleaning.fill_mode(df).select("s", "n", "whole").collect()) == [
        ("a", 1, 1), ("a", 1, 1), ("a", 2, 2), ("b", 1, 2), ("b", 2, 1)]


def test_mean_of_wide_decimals(spark):
    from decimal import Decimal
    large = "1" + "0" * 30 + ".25"
    df = spark.createDataFrame([(Decimal(large),), (Decimal("0.00"),), (None,)], "d decimal(38,2)")
    assert cleaning.fill_mean(df).where("d > 1").agg({"d": "min"}).first()[0] == Decimal("5" + "0" * 29 + ".13")
