-- Per table and column profiled in at least two runs: the latest profiles of the two last runs and their changes.
WITH latest AS (
    SELECT * FROM profile_store
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY profiled_at DESC, profile_id DESC) = 1
),
pairs AS (
    SELECT l.*, p.profiled_at AS previous_profiled_at, p.row_count AS previous_row_count,
           p.null_percentage AS prev_null, p.distinct_percentage AS prev_distinct
    FROM latest l JOIN profile_store p
      ON p.table_name = l.table_name AND p.column_name = l.column_name AND p.profiled_at < l.profiled_at - INTERVAL 60 SECONDS
    QUALIFY row_number() OVER (PARTITION BY p.table_name, p.column_name ORDER BY p.profiled_at DESC, p.profile_id DESC) = 1
)
SELECT table_name, column_name, previous_profiled_at, profiled_at AS latest_profiled_at, previous_row_count,
       row_count AS latest_row_count, row_count - previous_row_count AS row_count_change,
       round(null_percentage - prev_null, 2) AS null_percentage_change,
       round(distinct_percentage - prev_distinct, 2) AS distinct_percentage_change
FROM pairs
