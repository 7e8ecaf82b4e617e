-- Pattern check on raw_orders.date_string (the pattern is anchored).
WITH c AS (SELECT count(*) AS checked, count(*) FILTER (WHERE date_string IS NOT NULL AND NOT regexp_matches(date_string, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')) AS failed FROM raw_orders)
SELECT CASE WHEN failed = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       checked AS records_checked, failed AS records_failed,
       CASE WHEN checked = 0 THEN NULL ELSE (failed * 20000 + checked) // (2 * checked) / 100.0 END AS failure_rate,
       '{"message":"' || failed || ' values that do not match the pattern"}' AS details
FROM c
