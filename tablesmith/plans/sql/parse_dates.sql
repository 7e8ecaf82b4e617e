-- Order lines whose text date is a real zero-padded yyyy-MM-dd date, with that date.
SELECT order_id, CAST(date_string AS DATE) AS order_date, total_amount, order_status
FROM raw_orders WHERE regexp_full_match(date_string, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_string AS DATE) IS NOT NULL
