"""Queries without a single expected result, checked on the whole sf0.01 tables
against brute-force computations, round trips and stated properties."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tablesmith.plans import standard
from tablesmith.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _duck(folder, sql, *tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _keyset(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


def test_deduplicate_keeps_one_input_row_per_key(spark, folder):
    keys = ["first_name", "last_name", "phone"]
    out = standard.deduplicate(spark, folder).collect()
    src = spark.read.parquet(f"{folder}/customer_records.parquet")
    assert len(out) == src.select(*keys).distinct().count()
    assert len({tuple(r[k] for k in keys) for r in out}) == len(out)
    # every output row is an input row
    assert spark.createDataFrame(out, src.schema).exceptAll(src).count() == 0


def test_dedup_table_job_matches_distinct_emails(spark, folder):
    out = standard.deduplicate_table_job(spark, folder)
    src = spark.read.parquet(f"{folder}/customer_records.parquet")
    assert out.columns == src.columns
    assert out.count() == src.select("email").distinct().count()
    assert out.exceptAll(src).count() == 0


def test_customer_email_dedup_brute_force(spark, folder):
    got = {r["email"]: r["customer_id"] for r in standard.customer_email_dedup(spark, folder).collect()}
    expected = dict(_duck(folder, """
        SELECT lower(trim(email, ' ')) AS e, min(customer_id) FROM customer_records
        WHERE email IS NOT NULL GROUP BY e""", "customer_records"))
    assert got == expected


def test_clean_nulls_job_fills_every_numeric_null(spark, folder):
    out = standard.clean_nulls_job(spark, folder)
    src = spark.read.parquet(f"{folder}/product_catalog.parquet")
    assert out.count() == src.count() and out.dtypes == src.dtypes
    numeric = ["price", "stock_quantity", "supplier_id", "weight_kg"]
    assert out.where(" OR ".join(f"{c} IS NULL" for c in numeric)).count() == 0
    joined = src.alias("s").join(out.alias("o"), "product_id")
    for c in numeric:
        assert joined.where(F.col(f"s.{c}").isNotNull() & (F.col(f"s.{c}") != F.col(f"o.{c}"))).count() == 0


def test_standardize_text_job_lowercases_email(spark, folder):
    out = standard.standardize_text_job(spark, folder)
    expected = standard.standardize_lower(spark, folder)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_custom_sql_matches_duckdb(spark, folder):
    got = _keyset([r.asDict() for r in standard.custom_sql_transform(spark, folder).collect()],
                  ["category", "order_lines", "revenue"])
    rows = _duck(folder, standard.CATEGORY_REVENUE_SQL, "raw_orders", "product_catalog")
    assert got == sorted(rows, key=repr)


def test_table_inventory_sizes_and_counts(spark, folder):
    inv = {r["table_name"]: r for r in standard.table_inventory(spark, folder).collect()}
    counts = {r["table_name"]: r["row_count"] for r in standard.table_row_counts(spark, folder).collect()}
    assert set(inv) == set(standard.WORKLOAD_TABLES)
    for name, row in inv.items():
        path = f"{folder}/{name}.parquet"
        assert row["row_count"] == counts[name]
        assert row["bytes"] == os.path.getsize(path)
        assert row["created"] is not None


def test_approx_distinct_within_five_percent_of_exact(spark, folder):
    est = {r["column_name"]: r["distinct_estimate"] for r in standard.profile_distinct_approx(spark, folder).collect()}
    exact = {r["column_name"]: r["distinct_count"] for r in standard.profile_distinct(spark, folder).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n, c


def test_samples_come_from_the_column(spark, folder):
    samples = {r["column_name"]: r["sample_values"] for r in standard.profile_samples(spark, folder).collect()}
    src = spark.read.parquet(f"{folder}/raw_orders.parquet")
    nulls = {r["column_name"]: r for r in standard.profile_nulls(spark, folder).collect()}
    for c, values in samples.items():
        non_null = nulls[c]["row_count"] - nulls[c]["null_count"]
        assert len(values) == min(100, non_null)
        texts = {r[0] for r in src.select(F.col(c).cast("string")).where(F.col(c).isNotNull()).distinct().collect()}
        assert set(values) <= texts, c


def test_profile_job_agrees_with_single_statistics(spark, folder):
    prof = {r["column_name"]: r for r in standard.profile_table_job(spark, folder).collect()}
    cust = spark.read.parquet(f"{folder}/customer_records.parquet")
    assert set(prof) == set(cust.columns)
    for c in cust.columns:
        row = prof[c]
        n = cust.count()
        nn = cust.where(F.col(c).isNotNull()).count()
        d = cust.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert (row["row_count"], row["null_count"], row["distinct_count"]) == (n, n - nn, d)
        assert len(row["sample_values"]) == min(100, nn)
        assert row["table_name"] == "customer_records" and row["profile_id"]


def test_lineitem_profile_matches_duckdb_counts(spark, folder):
    prof = {r["column_name"]: r for r in standard.profile_lineitem(spark, folder).collect()}
    for c, row in prof.items():
        n, nn, d = _duck(folder, f'SELECT count(*), count("{c}"), count(DISTINCT "{c}") FROM lineitem', "lineitem")[0]
        assert (row["row_count"], row["null_count"], row["distinct_count"]) == (n, n - nn, d), c


def test_execute_cleaning_job_logs_one_final_row_per_job(spark, folder):
    out = standard.execute_cleaning_job(spark, folder).collect()
    jobs = _duck(folder, "SELECT job_id, transformation_type, source_table FROM cleaning_jobs", "cleaning_jobs")
    assert sorted(r["job_id"] for r in out) == sorted(j[0] for j in jobs)
    for r in out:
        assert r["status"] in ("SUCCESS", "FAILED")
        assert r["completed_at"] >= r["started_at"]
        assert r["execution_time_seconds"] == float(int((r["completed_at"] - r["started_at"]).total_seconds()))
        if r["status"] == "FAILED":
            assert r["error_message"] and r["rows_processed"] is None
        else:
            assert r["error_message"] is None and r["rows_processed"] is not None


def test_streams_equal_their_batch_queries(spark, folder):
    a = stream_jobs.stream_job_run_state(spark, folder)
    b = standard.job_run_state(spark, folder)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
