-- Joined results per rule severity.
WITH res AS (SELECT DISTINCT * FROM check_results),
joined AS (
    SELECT r.result_id, k.check_name, k.table_name, k.column_name, k.check_type, r.status,
           r.records_checked, r.records_failed, r.failure_rate, r.execution_time, k.severity
    FROM res r JOIN check_rules k ON r.check_id = k.check_id
)
SELECT severity, count(*) AS result_count FROM joined GROUP BY severity
