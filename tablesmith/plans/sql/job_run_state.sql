-- One row per run: its end snapshot if any, else its start snapshot.
WITH runs AS (
    SELECT * FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY execution_id
                               ORDER BY CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
                                        completed_at DESC NULLS LAST, status DESC) = 1
)
SELECT execution_id, job_id, started_at, completed_at, status, rows_processed, rows_affected, error_message, execution_time_seconds FROM runs
