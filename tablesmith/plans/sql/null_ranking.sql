-- Columns of each table ranked by missing share, highest first, NULL shares last.
WITH current AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY profiled_at DESC, profile_id DESC) = 1
)
SELECT table_name, column_name, null_percentage,
       CAST(row_number() OVER (PARTITION BY table_name
                               ORDER BY null_percentage DESC NULLS LAST, column_name ASC) AS INTEGER) AS null_rank
FROM current
