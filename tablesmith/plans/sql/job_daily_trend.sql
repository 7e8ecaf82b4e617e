-- Runs per start day and status since seven days before 2025-07-01.
WITH runs AS (
    SELECT * FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY execution_id
                               ORDER BY CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
                                        completed_at DESC NULLS LAST, status DESC) = 1
)
SELECT CAST(started_at AS DATE) AS execution_date, status, count(*) AS run_count
FROM runs WHERE started_at >= TIMESTAMP '2025-06-24 00:00:00' GROUP BY 1, 2
