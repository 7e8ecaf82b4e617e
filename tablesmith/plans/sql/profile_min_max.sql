-- Smallest and largest non-NULL value per column of raw_orders, as text.
SELECT 'order_id' AS column_name, CAST(min(order_id) AS VARCHAR) AS min_value, CAST(max(order_id) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'customer_id' AS column_name, CAST(min(customer_id) AS VARCHAR) AS min_value, CAST(max(customer_id) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'product_id' AS column_name, CAST(min(product_id) AS VARCHAR) AS min_value, CAST(max(product_id) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'order_date' AS column_name, CAST(min(order_date) AS VARCHAR) AS min_value, CAST(max(order_date) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'date_string' AS column_name, CAST(min(date_string) AS VARCHAR) AS min_value, CAST(max(date_string) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'quantity' AS column_name, CAST(min(quantity) AS VARCHAR) AS min_value, CAST(max(quantity) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'unit_price' AS column_name, CAST(min(unit_price) AS VARCHAR) AS min_value, CAST(max(unit_price) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'price' AS column_name, CAST(min(price) AS VARCHAR) AS min_value, CAST(max(price) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'total_amount' AS column_name, CAST(min(total_amount) AS VARCHAR) AS min_value, CAST(max(total_amount) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'payment_method' AS column_name, CAST(min(payment_method) AS VARCHAR) AS min_value, CAST(max(payment_method) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'shipping_address' AS column_name, CAST(min(shipping_address) AS VARCHAR) AS min_value, CAST(max(shipping_address) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'order_status' AS column_name, CAST(min(order_status) AS VARCHAR) AS min_value, CAST(max(order_status) AS VARCHAR) AS max_value
FROM raw_orders
UNION ALL
SELECT 'ingested_at' AS column_name, CAST(min(ingested_at) AS VARCHAR) AS min_value, CAST(max(ingested_at) AS VARCHAR) AS max_value
FROM raw_orders
