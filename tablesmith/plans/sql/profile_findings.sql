-- Per column of raw_orders: missing and distinct shares, key-candidate and high-null flags.
SELECT column_name, null_percentage, distinct_percentage,
       coalesce(distinct_percentage > 95, false) AS is_key_candidate,
       coalesce(null_percentage > 20, false) AS is_high_null
FROM (
SELECT 'order_id' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(order_id)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(order_id) = 0 THEN NULL ELSE ((count(DISTINCT order_id)) * 20000 + (count(order_id))) // (2 * (count(order_id))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'customer_id' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(customer_id)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(customer_id) = 0 THEN NULL ELSE ((count(DISTINCT customer_id)) * 20000 + (count(customer_id))) // (2 * (count(customer_id))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'product_id' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(product_id)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(product_id) = 0 THEN NULL ELSE ((count(DISTINCT product_id)) * 20000 + (count(product_id))) // (2 * (count(product_id))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'order_date' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(order_date)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(order_date) = 0 THEN NULL ELSE ((count(DISTINCT order_date)) * 20000 + (count(order_date))) // (2 * (count(order_date))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'date_string' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(date_string)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(date_string) = 0 THEN NULL ELSE ((count(DISTINCT date_string)) * 20000 + (count(date_string))) // (2 * (count(date_string))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'quantity' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(quantity)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(quantity) = 0 THEN NULL ELSE ((count(DISTINCT quantity)) * 20000 + (count(quantity))) // (2 * (count(quantity))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'unit_price' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(unit_price)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(unit_price) = 0 THEN NULL ELSE ((count(DISTINCT unit_price)) * 20000 + (count(unit_price))) // (2 * (count(unit_price))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'price' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(price)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(price) = 0 THEN NULL ELSE ((count(DISTINCT price)) * 20000 + (count(price))) // (2 * (count(price))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'total_amount' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(total_amount)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(total_amount) = 0 THEN NULL ELSE ((count(DISTINCT total_amount)) * 20000 + (count(total_amount))) // (2 * (count(total_amount))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'payment_method' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(payment_method)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(payment_method) = 0 THEN NULL ELSE ((count(DISTINCT payment_method)) * 20000 + (count(payment_method))) // (2 * (count(payment_method))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'shipping_address' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(shipping_address)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(shipping_address) = 0 THEN NULL ELSE ((count(DISTINCT shipping_address)) * 20000 + (count(shipping_address))) // (2 * (count(shipping_address))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'order_status' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(order_status)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(order_status) = 0 THEN NULL ELSE ((count(DISTINCT order_status)) * 20000 + (count(order_status))) // (2 * (count(order_status))) / 100.0 END AS distinct_percentage
FROM raw_orders
UNION ALL
SELECT 'ingested_at' AS column_name,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((count(*) - count(ingested_at)) * 20000 + (count(*))) // (2 * (count(*))) / 100.0 END AS null_percentage,
       CASE WHEN count(ingested_at) = 0 THEN NULL ELSE ((count(DISTINCT ingested_at)) * 20000 + (count(ingested_at))) // (2 * (count(ingested_at))) / 100.0 END AS distinct_percentage
FROM raw_orders
) s
