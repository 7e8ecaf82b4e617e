-- Failed joined results and failed records per rule table and day.
WITH res AS (SELECT DISTINCT * FROM check_results),
joined AS (
    SELECT r.result_id, k.check_name, k.table_name, k.column_name, k.check_type, r.status,
           r.records_checked, r.records_failed, r.failure_rate, r.execution_time, k.severity
    FROM res r JOIN check_rules k ON r.check_id = k.check_id
)
SELECT table_name, CAST(execution_time AS DATE) AS check_date, count(*) AS failed_results,
       sum(records_failed) AS failed_records
FROM joined WHERE status = 'FAILED' AND execution_time IS NOT NULL
GROUP BY 1, 2
