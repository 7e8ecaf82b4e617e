-- Joined results with status FAILED or WARNING on customer_records or raw_orders.
WITH res AS (SELECT DISTINCT * FROM check_results),
joined AS (
    SELECT r.result_id, k.check_name, k.table_name, k.column_name, k.check_type, r.status,
           r.records_checked, r.records_failed, r.failure_rate, r.execution_time, k.severity
    FROM res r JOIN check_rules k ON r.check_id = k.check_id
)
SELECT result_id, check_name, table_name, column_name, check_type, status, records_checked, records_failed, failure_rate, execution_time, severity FROM joined
WHERE status IN ('FAILED', 'WARNING') AND table_name IN ('customer_records', 'raw_orders')
