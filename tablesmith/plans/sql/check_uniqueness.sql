-- Uniqueness check on customer_records.email: every row of a repeated non-NULL value.
WITH c AS (SELECT (SELECT count(*) FROM customer_records) AS checked, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customer_records WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS failed)
SELECT CASE WHEN failed = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       checked AS records_checked, failed AS records_failed,
       CASE WHEN checked = 0 THEN NULL ELSE (failed * 20000 + checked) // (2 * checked) / 100.0 END AS failure_rate,
       '{"message":"' || failed || ' rows sharing their value with another row"}' AS details
FROM c
