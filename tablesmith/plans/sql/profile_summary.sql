-- Per table: largest row count, columns, mostly-NULL and near-constant columns.
WITH current AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY profiled_at DESC, profile_id DESC) = 1
)
SELECT table_name, max(row_count) AS total_rows, count(*) AS column_count,
       count(*) FILTER (WHERE null_percentage > 50) AS high_null_columns,
       count(*) FILTER (WHERE distinct_percentage < 1) AS low_cardinality_columns
FROM current GROUP BY table_name
