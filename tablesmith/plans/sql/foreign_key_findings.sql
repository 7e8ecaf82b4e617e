-- Every column against every key column of another table with the same type and a value in common.
WITH cells AS (
    SELECT 'customer_records' AS table_name, 'customer_id' AS column_name, 'BIGINT' AS value_type, CAST(customer_id AS VARCHAR) AS value FROM customer_records UNION ALL
    SELECT 'customer_records', 'email', 'VARCHAR', CAST(email AS VARCHAR) FROM customer_records UNION ALL
    SELECT 'customer_records', 'first_name', 'VARCHAR', CAST(first_name AS VARCHAR) FROM customer_records UNION ALL
    SELECT 'customer_records', 'last_name', 'VARCHAR', CAST(last_name AS VARCHAR) FROM customer_records UNION ALL
    SELECT 'customer_records', 'phone', 'VARCHAR', CAST(phone AS VARCHAR) FROM customer_records UNION ALL
    SELECT 'customer_records', 'signup_date', 'DATE', CAST(signup_date AS VARCHAR) FROM customer_records UNION ALL
    SELECT 'customer_records', 'country', 'VARCHAR', CAST(country AS VARCHAR) FROM customer_records UNION ALL
    SELECT 'customer_records', 'status', 'VARCHAR', CAST(status AS VARCHAR) FROM customer_records UNION ALL
    SELECT 'customer_records', 'lifetime_value', 'DECIMAL(10,2)', CAST(lifetime_value AS VARCHAR) FROM customer_records UNION ALL
    SELECT 'product_catalog', 'product_id', 'BIGINT', CAST(product_id AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'product_catalog', 'product_name', 'VARCHAR', CAST(product_name AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'product_catalog', 'category', 'VARCHAR', CAST(category AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'product_catalog', 'price', 'DECIMAL(10,2)', CAST(price AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'product_catalog', 'stock_quantity', 'INTEGER', CAST(stock_quantity AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'product_catalog', 'supplier_id', 'BIGINT', CAST(supplier_id AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'product_catalog', 'weight_kg', 'DECIMAL(8,2)', CAST(weight_kg AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'product_catalog', 'is_active', 'BOOLEAN', CAST(is_active AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'product_catalog', 'last_updated', 'TIMESTAMP', CAST(last_updated AS VARCHAR) FROM product_catalog UNION ALL
    SELECT 'raw_orders', 'order_id', 'BIGINT', CAST(order_id AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'customer_id', 'BIGINT', CAST(customer_id AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'product_id', 'BIGINT', CAST(product_id AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'order_date', 'DATE', CAST(order_date AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'date_string', 'VARCHAR', CAST(date_string AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'quantity', 'INTEGER', CAST(quantity AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'unit_price', 'DECIMAL(10,2)', CAST(unit_price AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'price', 'VARCHAR', CAST(price AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'total_amount', 'DECIMAL(10,2)', CAST(total_amount AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'payment_method', 'VARCHAR', CAST(payment_method AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'shipping_address', 'VARCHAR', CAST(shipping_address AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'order_status', 'VARCHAR', CAST(order_status AS VARCHAR) FROM raw_orders UNION ALL
    SELECT 'raw_orders', 'ingested_at', 'TIMESTAMP', CAST(ingested_at AS VARCHAR) FROM raw_orders
),
held AS (
    SELECT table_name, column_name, value_type, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
sizes AS (
    SELECT table_name, column_name, count(*) AS distinct_values, sum(n) AS value_rows FROM held GROUP BY ALL
),
keys AS (
    SELECT table_name, column_name FROM sizes
    WHERE ((distinct_values * 20000 + value_rows) // (2 * value_rows)) / 100.0 > 95
),
matched AS (
    SELECT c.table_name, c.column_name, k.table_name AS key_table, k.column_name AS key_column,
           count(*) AS matched_values, sum(c.n) AS matched_rows
    FROM held c JOIN held k ON c.value_type = k.value_type AND c.value = k.value AND c.table_name <> k.table_name
    WHERE (k.table_name, k.column_name) IN (SELECT (table_name, column_name) FROM keys)
    GROUP BY ALL
)
SELECT m.table_name, m.column_name, m.key_table, m.key_column,
       ((m.matched_values * 20000 + s.distinct_values) // (2 * s.distinct_values)) / 100.0 AS matched_percentage,
       CAST(s.value_rows - m.matched_rows AS BIGINT) AS orphan_rows
FROM matched m JOIN sizes s ON m.table_name = s.table_name AND m.column_name = s.column_name
