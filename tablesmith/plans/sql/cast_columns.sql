-- Order ids with the text price as a decimal, NULL when unreadable.
SELECT order_id, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END AS price FROM raw_orders
