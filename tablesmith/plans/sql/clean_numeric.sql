-- Order lines with missing quantities and unreadable prices as zero, and their product.
WITH c AS (
    SELECT order_id, coalesce(quantity, 0) AS quantity,
           coalesce(CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS price
    FROM raw_orders
)
SELECT order_id, quantity, price, CAST(quantity * price AS DECIMAL(21,2)) AS total FROM c
