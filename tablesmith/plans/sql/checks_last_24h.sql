-- Distinct results logged since one day before 2025-07-01.
SELECT count(DISTINCT result_id) AS result_count FROM check_results
WHERE execution_time >= TIMESTAMP '2025-06-30 00:00:00'
