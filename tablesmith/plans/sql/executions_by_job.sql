-- Joined runs per job name.
WITH runs AS (
    SELECT * FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY execution_id
                               ORDER BY CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
                                        completed_at DESC NULLS LAST, status DESC) = 1
),
jr AS (SELECT r.*, j.job_name FROM runs r JOIN cleaning_jobs j ON r.job_id = j.job_id)
SELECT job_name, count(*) AS run_count FROM jr GROUP BY job_name
