-- Tables, current column profiles and their mean missing share.
WITH current AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY profiled_at DESC, profile_id DESC) = 1
)
SELECT count(DISTINCT table_name) AS tables_profiled, count(*) AS columns_profiled,
       coalesce((2 * sum(CAST(round(null_percentage * 100) AS BIGINT)) + count(null_percentage)) // (2 * count(null_percentage)) / 100.0, 0.0) AS avg_null_percentage
FROM current
