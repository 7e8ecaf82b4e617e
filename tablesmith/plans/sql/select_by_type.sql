-- The numeric columns of raw_orders.
SELECT order_id, customer_id, product_id, quantity, unit_price, total_amount FROM raw_orders
