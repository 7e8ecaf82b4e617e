-- Every rule with the outcome of its latest timed result.
WITH latest AS (
    SELECT * FROM check_results WHERE execution_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY execution_time DESC, result_id DESC) = 1
)
SELECT k.check_id, k.check_name, k.table_name, k.check_type, k.severity, k.is_active,
       l.status AS last_status, l.execution_time AS last_execution_time,
       l.records_failed AS last_records_failed, l.failure_rate AS last_failure_rate
FROM check_rules k LEFT JOIN latest l ON k.check_id = l.check_id
