-- Duplicate check on customer_records.email: rows minus distinct non-NULL values.
WITH c AS (SELECT count(*) AS checked, count(*) - count(DISTINCT email) AS failed FROM customer_records)
SELECT CASE WHEN failed = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       checked AS records_checked, failed AS records_failed,
       CASE WHEN checked = 0 THEN NULL ELSE (failed * 20000 + checked) // (2 * checked) / 100.0 END AS failure_rate,
       '{"message":"' || failed || ' rows beyond the first of their value"}' AS details
FROM c
