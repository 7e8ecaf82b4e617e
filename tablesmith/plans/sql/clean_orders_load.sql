-- Typed order lines: valid text dates only, quantities defaulted to 0, text prices parsed (0 when unreadable).
WITH c AS (
    SELECT order_id, customer_id, product_id, CAST(date_string AS DATE) AS order_date,
           coalesce(quantity, 0) AS quantity, coalesce(CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS price, order_status
    FROM raw_orders WHERE regexp_full_match(date_string, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_string AS DATE) IS NOT NULL
)
SELECT order_id, customer_id, product_id, order_date, quantity, price,
       CAST(quantity * price AS DECIMAL(21,2)) AS total, order_status
FROM c
