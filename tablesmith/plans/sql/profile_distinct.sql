-- Exact distinct non-NULL values per column of raw_orders and their share of non-NULL rows.
SELECT 'order_id' AS column_name, count(DISTINCT order_id) AS distinct_count,
       CASE WHEN count(order_id) = 0 THEN NULL ELSE ((count(DISTINCT order_id)) * 20000 + (count(order_id))) // (2 * (count(order_id))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'customer_id' AS column_name, count(DISTINCT customer_id) AS distinct_count,
       CASE WHEN count(customer_id) = 0 THEN NULL ELSE ((count(DISTINCT customer_id)) * 20000 + (count(customer_id))) // (2 * (count(customer_id))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'product_id' AS column_name, count(DISTINCT product_id) AS distinct_count,
       CASE WHEN count(product_id) = 0 THEN NULL ELSE ((count(DISTINCT product_id)) * 20000 + (count(product_id))) // (2 * (count(product_id))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'order_date' AS column_name, count(DISTINCT order_date) AS distinct_count,
       CASE WHEN count(order_date) = 0 THEN NULL ELSE ((count(DISTINCT order_date)) * 20000 + (count(order_date))) // (2 * (count(order_date))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'date_string' AS column_name, count(DISTINCT date_string) AS distinct_count,
       CASE WHEN count(date_string) = 0 THEN NULL ELSE ((count(DISTINCT date_string)) * 20000 + (count(date_string))) // (2 * (count(date_string))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'quantity' AS column_name, count(DISTINCT quantity) AS distinct_count,
       CASE WHEN count(quantity) = 0 THEN NULL ELSE ((count(DISTINCT quantity)) * 20000 + (count(quantity))) // (2 * (count(quantity))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'unit_price' AS column_name, count(DISTINCT unit_price) AS distinct_count,
       CASE WHEN count(unit_price) = 0 THEN NULL ELSE ((count(DISTINCT unit_price)) * 20000 + (count(unit_price))) // (2 * (count(unit_price))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'price' AS column_name, count(DISTINCT price) AS distinct_count,
       CASE WHEN count(price) = 0 THEN NULL ELSE ((count(DISTINCT price)) * 20000 + (count(price))) // (2 * (count(price))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'total_amount' AS column_name, count(DISTINCT total_amount) AS distinct_count,
       CASE WHEN count(total_amount) = 0 THEN NULL ELSE ((count(DISTINCT total_amount)) * 20000 + (count(total_amount))) // (2 * (count(total_amount))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'payment_method' AS column_name, count(DISTINCT payment_method) AS distinct_count,
       CASE WHEN count(payment_method) = 0 THEN NULL ELSE ((count(DISTINCT payment_method)) * 20000 + (count(payment_method))) // (2 * (count(payment_method))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'shipping_address' AS column_name, count(DISTINCT shipping_address) AS distinct_count,
       CASE WHEN count(shipping_address) = 0 THEN NULL ELSE ((count(DISTINCT shipping_address)) * 20000 + (count(shipping_address))) // (2 * (count(shipping_address))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'order_status' AS column_name, count(DISTINCT order_status) AS distinct_count,
       CASE WHEN count(order_status) = 0 THEN NULL ELSE ((count(DISTINCT order_status)) * 20000 + (count(order_status))) // (2 * (count(order_status))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'ingested_at' AS column_name, count(DISTINCT ingested_at) AS distinct_count,
       CASE WHEN count(ingested_at) = 0 THEN NULL ELSE ((count(DISTINCT ingested_at)) * 20000 + (count(ingested_at))) // (2 * (count(ingested_at))) / 100.0 END AS distinct_percentage
FROM raw_orders
