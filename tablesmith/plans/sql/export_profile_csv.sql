-- Current statistics of raw_orders, by column, as exported.
WITH current AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY profiled_at DESC, profile_id DESC) = 1
)
SELECT column_name, data_type, row_count, null_count, null_percentage, distinct_count,
       distinct_percentage, min_value, max_value, avg_value, profiled_at
FROM current WHERE table_name = 'raw_orders'
