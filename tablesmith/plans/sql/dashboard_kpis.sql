-- Headline figures as of 2025-07-01.
WITH runs AS (
    SELECT * FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY execution_id
                               ORDER BY CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
                                        completed_at DESC NULLS LAST, status DESC) = 1
),
recent AS (SELECT * FROM runs WHERE started_at >= TIMESTAMP '2025-06-24 00:00:00')
SELECT (SELECT count(DISTINCT table_name) FROM profile_store) AS tables_profiled,
       (SELECT count(DISTINCT result_id) FROM check_results
         WHERE execution_time >= TIMESTAMP '2025-06-30 00:00:00') AS checks_last_24h,
       (SELECT count(*) FROM cleaning_jobs WHERE is_active) AS active_jobs,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0
                    ELSE (count(*) FILTER (WHERE status = 'SUCCESS') * 2000 + count(*)) // (2 * count(*)) / 10.0 END
          FROM recent) AS job_success_rate
