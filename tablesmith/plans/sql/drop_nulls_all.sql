-- Products with no NULL in any column.
SELECT product_id, product_name, category, price, stock_quantity, supplier_id, weight_kg, is_active, last_updated FROM product_catalog
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
  AND stock_quantity IS NOT NULL AND supplier_id IS NOT NULL AND weight_kg IS NOT NULL
  AND is_active IS NOT NULL AND last_updated IS NOT NULL
