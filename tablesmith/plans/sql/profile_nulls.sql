-- Rows, NULL rows and NULL share (half up, 2 places) per column of raw_orders.
SELECT 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(order_id)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(customer_id)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(product_id)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'order_date' AS column_name, count(*) AS row_count, count(*) - count(order_date) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(order_date)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'date_string' AS column_name, count(*) AS row_count, count(*) - count(date_string) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(date_string)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'quantity' AS column_name, count(*) AS row_count, count(*) - count(quantity) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(quantity)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'unit_price' AS column_name, count(*) AS row_count, count(*) - count(unit_price) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(unit_price)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'price' AS column_name, count(*) AS row_count, count(*) - count(price) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(price)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'total_amount' AS column_name, count(*) AS row_count, count(*) - count(total_amount) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(total_amount)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'payment_method' AS column_name, count(*) AS row_count, count(*) - count(payment_method) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(payment_method)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'shipping_address' AS column_name, count(*) AS row_count, count(*) - count(shipping_address) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(shipping_address)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'order_status' AS column_name, count(*) AS row_count, count(*) - count(order_status) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(order_status)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
UNION ALL
SELECT 'ingested_at' AS column_name, count(*) AS row_count, count(*) - count(ingested_at) AS null_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(ingested_at)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage
FROM raw_orders
