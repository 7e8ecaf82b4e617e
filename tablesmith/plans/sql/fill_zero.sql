-- Products with NULL numbers replaced by zero.
SELECT product_id, product_name, category, coalesce(price, 0)::DECIMAL(10,2) AS price,
       coalesce(stock_quantity, 0)::INTEGER AS stock_quantity, coalesce(supplier_id, 0)::BIGINT AS supplier_id,
       coalesce(weight_kg, 0)::DECIMAL(8,2) AS weight_kg, is_active, last_updated
FROM product_catalog
