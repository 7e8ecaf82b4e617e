-- Run counts, success share, mean duration and rows processed over joined runs.
WITH runs AS (
    SELECT * FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY execution_id
                               ORDER BY CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
                                        completed_at DESC NULLS LAST, status DESC) = 1
),
jr AS (SELECT r.*, j.job_name FROM runs r JOIN cleaning_jobs j ON r.job_id = j.job_id)
SELECT count(*) AS total_runs,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE status = 'SUCCESS') * 2000 + count(*)) // (2 * count(*)) / 10.0 END AS success_rate,
       round(avg(execution_time_seconds), 1) AS avg_duration_seconds,
       coalesce(sum(rows_processed), 0)::BIGINT AS total_rows_processed
FROM jr
