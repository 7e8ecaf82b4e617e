-- SUCCESS share of runs started since seven days before 2025-07-01.
WITH runs AS (
    SELECT * FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY execution_id
                               ORDER BY CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
                                        completed_at DESC NULLS LAST, status DESC) = 1
)
SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE status = 'SUCCESS') * 2000 + count(*)) // (2 * count(*)) / 10.0 END AS success_rate
FROM runs WHERE started_at >= TIMESTAMP '2025-06-24 00:00:00'
