-- Current profile of every table and column: the latest row, ties by greater profile_id.
WITH current AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY profiled_at DESC, profile_id DESC) = 1
)
SELECT profile_id, table_name, column_name, data_type, row_count, null_count, null_percentage,
       distinct_count, distinct_percentage, min_value, max_value, avg_value, sample_values, profiled_at
FROM current
