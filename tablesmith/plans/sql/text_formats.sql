-- Formats of all text columns: a run of letters is A, a digit 9; shares half up to 2 places.
WITH v AS (
    SELECT 'customer_records' AS table_name, column_name, value
    FROM (UNPIVOT (SELECT email, first_name, last_name, phone, country, status FROM customer_records)
          ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'product_catalog', column_name, value
    FROM (UNPIVOT (SELECT product_name, category FROM product_catalog) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'raw_orders', column_name, value
    FROM (UNPIVOT (SELECT date_string, price, payment_method, shipping_address, order_status FROM raw_orders)
          ON COLUMNS(*) INTO NAME column_name VALUE value)
), f AS (
    SELECT table_name, column_name, regexp_replace(regexp_replace(value, '\p{L}+', 'A', 'g'), '[0-9]', '9', 'g') AS format,
           count(*) AS n, min(value) AS example
    FROM v GROUP BY ALL
)
SELECT table_name, column_name, format, n AS row_count,
       (n * 20000 + sum(n) OVER c) // (2 * sum(n) OVER c) / 100.0 AS percentage, example
FROM f WINDOW c AS (PARTITION BY table_name, column_name)
