-- The newest delivered version of every order with an id; different rows delivered at the
-- same time are ordered by their values, column by column, NULL lowest.
SELECT * FROM raw_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
             order_date DESC NULLS LAST, date_string DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, price DESC NULLS LAST, total_amount DESC NULLS LAST,
             payment_method DESC NULLS LAST, shipping_address DESC NULLS LAST, order_status DESC NULLS LAST) = 1
