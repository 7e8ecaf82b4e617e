-- Range check 0..2000 on customer_records.lifetime_value.
WITH c AS (SELECT count(*) AS checked, count(*) FILTER (WHERE lifetime_value < 0 OR lifetime_value > 2000) AS failed FROM customer_records)
SELECT CASE WHEN failed = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       checked AS records_checked, failed AS records_failed,
       CASE WHEN checked = 0 THEN NULL ELSE (failed * 20000 + checked) // (2 * checked) / 100.0 END AS failure_rate,
       '{"message":"' || failed || ' values outside the allowed range"}' AS details
FROM c
