-- Distinct results per day and status over the whole log.
SELECT CAST(execution_time AS DATE) AS check_date, status, count(DISTINCT result_id) AS result_count
FROM check_results WHERE execution_time IS NOT NULL
GROUP BY 1, 2
