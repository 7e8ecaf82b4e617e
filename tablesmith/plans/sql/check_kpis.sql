-- Counts and shares over joined results.
WITH res AS (SELECT DISTINCT * FROM check_results),
joined AS (
    SELECT r.result_id, k.check_name, k.table_name, k.column_name, k.check_type, r.status,
           r.records_checked, r.records_failed, r.failure_rate, r.execution_time, k.severity
    FROM res r JOIN check_rules k ON r.check_id = k.check_id
)
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'PASSED') AS passed,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE status = 'PASSED') * 2000 + count(*)) // (2 * count(*)) / 10.0 END AS passed_share,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE status = 'FAILED') * 2000 + count(*)) // (2 * count(*)) / 10.0 END AS failed_share,
       (2 * sum(CAST(round(failure_rate * 100) AS BIGINT)) + count(failure_rate)) // (2 * count(failure_rate)) / 100.0 AS avg_failure_rate
FROM joined
