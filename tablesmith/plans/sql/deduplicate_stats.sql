-- Rows before and after keeping one row per (first_name, last_name, phone).
WITH k AS (SELECT DISTINCT first_name, last_name, phone FROM customer_records)
SELECT (SELECT count(*) FROM customer_records) AS rows_before, (SELECT count(*) FROM k) AS rows_after,
       (SELECT count(*) FROM customer_records) - (SELECT count(*) FROM k) AS duplicates_removed
