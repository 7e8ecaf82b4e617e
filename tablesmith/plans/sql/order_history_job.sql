-- The state of every order after each delivery, successive equal states joined to one version.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, ingested_at
        ORDER BY customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST, date_string DESC NULLS LAST,
                 quantity DESC NULLS LAST, unit_price DESC NULLS LAST, price DESC NULLS LAST, total_amount DESC NULLS LAST,
                 payment_method DESC NULLS LAST, shipping_address DESC NULLS LAST, order_status DESC NULLS LAST) AS place
    FROM raw_orders WHERE order_id IS NOT NULL
), states AS (
    SELECT *, row(customer_id, product_id, order_date, date_string, quantity, unit_price, price, total_amount,
                  payment_method, shipping_address, order_status) AS state
    FROM numbered WHERE place = 1
), changes AS (
    SELECT * FROM states
    WINDOW t AS (PARTITION BY order_id ORDER BY ingested_at)
    QUALIFY row_number() OVER t = 1 OR state IS DISTINCT FROM lag(state) OVER t
)
SELECT order_id, customer_id, product_id, order_date, date_string, quantity, unit_price, price, total_amount, payment_method,
       shipping_address, order_status, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS valid_to
FROM changes
