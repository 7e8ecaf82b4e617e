-- Current columns with a distinct share strictly above 95.
WITH current AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY profiled_at DESC, profile_id DESC) = 1
)
SELECT table_name, column_name, distinct_count, distinct_percentage FROM current WHERE distinct_percentage > 95
