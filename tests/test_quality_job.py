"""Running the stored rules gives, per rule, what a direct count over the table gives."""

import json
import os

import duckdb

from tablesmith.plans import standard


def _expected_failed(con, table, rule):
    col, kind, params = rule["column_name"], rule["check_type"], json.loads(rule["check_parameters"] or "{}")
    if kind == "NULL_CHECK":
        return con.execute(f'SELECT count(*) - count("{col}") FROM {table}').fetchone()[0]
    if kind == "DUPLICATE_CHECK":
        return con.execute(f'SELECT count(*) - count(DISTINCT "{col}") FROM {table}').fetchone()[0]
    if kind == "RANGE_CHECK":
        lo, hi = params.get("min_value", 0), params.get("max_value", 100)
        return con.execute(f'SELECT count(*) FROM {table} WHERE "{col}" < {lo} OR "{col}" > {hi}').fetchone()[0]
    if kind == "PATTERN_CHECK":
        return con.execute(f'SELECT count(*) FROM {table} WHERE "{col}" IS NOT NULL '
                           f'AND NOT regexp_matches("{col}", ?)', [params["pattern"]]).fetchone()[0]
    if kind == "UNIQUENESS_CHECK" and col:
        return con.execute(f'SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM {table} '
                           f'WHERE "{col}" IS NOT NULL GROUP BY "{col}" HAVING count(*) > 1)').fetchone()[0]
    cols = [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall()]
    group = ", ".join(f'"{c}"' for c in cols)
    return con.execute(f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM {table} "
                       f"GROUP BY {group} HAVING count(*) > 1)").fetchone()[0]


def test_all_rules_match_direct_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["check_id"]: r for r in standard.run_all_quality_checks_job(spark, folder).collect()}
    con = duckdb.connect()
    tables = ["customer_records", "product_catalog", "raw_orders"]
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rules = con.execute(f"SELECT * FROM read_parquet('{folder}/check_rules.parquet')").fetchdf()
    expected_ids = set()
    for _, rule in rules.iterrows():
        active = rule["is_active"]
        inactive = active is not None and active == active and not bool(active)
        if inactive or rule["table_name"] not in tables:
            continue
        if rule["check_type"] == "PATTERN_CHECK" and "([a-z" in (rule["check_parameters"] or ""):
            continue
        expected_ids.add(rule["check_id"])
        row = got[rule["check_id"]]
        rows = con.execute(f"SELECT count(*) FROM {rule['table_name']}").fetchone()[0]
        assert row["records_checked"] == rows
        assert row["records_failed"] == _expected_failed(con, rule["table_name"], rule), rule["check_name"]
        assert row["status"] == ("PASSED" if row["records_failed"] == 0 else "FAILED")
        assert row["table_name"] == rule["table_name"]
    assert set(got) == expected_ids
