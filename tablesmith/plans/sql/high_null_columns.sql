-- Current columns with a missing share strictly above 20.
WITH current AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY profiled_at DESC, profile_id DESC) = 1
)
SELECT table_name, column_name, null_percentage, null_count FROM current WHERE null_percentage > 20
