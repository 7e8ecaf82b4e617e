-- Columns of each table ranked by distinct share, highest first, NULL shares last.
WITH current AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY profiled_at DESC, profile_id DESC) = 1
)
SELECT table_name, column_name, distinct_percentage,
       CAST(row_number() OVER (PARTITION BY table_name
                               ORDER BY distinct_percentage DESC NULLS LAST, column_name ASC) AS INTEGER) AS distinct_rank
FROM current
