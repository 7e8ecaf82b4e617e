-- Distinct results per day and status since seven days before 2025-07-01.
SELECT CAST(execution_time AS DATE) AS check_date, status, count(DISTINCT result_id) AS result_count
FROM check_results WHERE execution_time >= TIMESTAMP '2025-06-24 00:00:00'
GROUP BY 1, 2
