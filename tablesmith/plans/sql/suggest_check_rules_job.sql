-- What the current profiles show to hold and no stored rule, active or not, checks yet.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY profiled_at DESC, profile_id DESC) AS newest
    FROM profile_store
),
filled AS (
    SELECT * FROM ranked WHERE newest = 1 AND row_count > null_count
),
proposed AS (
    SELECT table_name, column_name, 'NULL_CHECK' AS check_type, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
    FROM filled WHERE null_count = 0
    UNION ALL
    SELECT table_name, column_name, 'UNIQUENESS_CHECK', NULL, NULL FROM filled WHERE distinct_count = row_count - null_count
    UNION ALL
    SELECT table_name, column_name, 'RANGE_CHECK', CAST(min_value AS DOUBLE), CAST(max_value AS DOUBLE)
    FROM filled
    WHERE data_type IN ('NUMBER', 'INTEGER', 'FLOAT')
      AND regexp_full_match(min_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(max_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT * FROM proposed p
WHERE NOT EXISTS (SELECT 1 FROM check_rules r
                  WHERE r.table_name = p.table_name AND r.column_name = p.column_name AND r.check_type = p.check_type)
