-- Mean per column of raw_orders over numbers and over text that reads as a decimal number.
SELECT 'order_id' AS column_name, avg(order_id)::DOUBLE AS avg_value
FROM raw_orders
UNION ALL
SELECT 'customer_id' AS column_name, avg(customer_id)::DOUBLE AS avg_value
FROM raw_orders
UNION ALL
SELECT 'product_id' AS column_name, avg(product_id)::DOUBLE AS avg_value
FROM raw_orders
UNION ALL
SELECT 'order_date' AS column_name, avg(CAST(NULL AS DOUBLE)) AS avg_value
FROM raw_orders
UNION ALL
SELECT 'date_string' AS column_name, avg(CASE WHEN regexp_full_match(trim(date_string, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(date_string, ' ') AS DOUBLE) END) AS avg_value
FROM raw_orders
UNION ALL
SELECT 'quantity' AS column_name, avg(quantity)::DOUBLE AS avg_value
FROM raw_orders
UNION ALL
SELECT 'unit_price' AS column_name, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_value
FROM raw_orders
UNION ALL
SELECT 'price' AS column_name, avg(CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) AS avg_value
FROM raw_orders
UNION ALL
SELECT 'total_amount' AS column_name, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_value
FROM raw_orders
UNION ALL
SELECT 'payment_method' AS column_name, avg(CASE WHEN regexp_full_match(trim(payment_method, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(payment_method, ' ') AS DOUBLE) END) AS avg_value
FROM raw_orders
UNION ALL
SELECT 'shipping_address' AS column_name, avg(CASE WHEN regexp_full_match(trim(shipping_address, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(shipping_address, ' ') AS DOUBLE) END) AS avg_value
FROM raw_orders
UNION ALL
SELECT 'order_status' AS column_name, avg(CASE WHEN regexp_full_match(trim(order_status, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(order_status, ' ') AS DOUBLE) END) AS avg_value
FROM raw_orders
UNION ALL
SELECT 'ingested_at' AS column_name, avg(CAST(NULL AS DOUBLE)) AS avg_value
FROM raw_orders
