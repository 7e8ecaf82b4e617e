-- Products with NULL price, stock and weight replaced by the column mean, rounded half up to the column's scale.
WITH m AS (
    SELECT CASE WHEN count(price) = 0 THEN NULL WHEN sum(CAST(price * 100 AS HUGEINT)) >= 0 THEN (2 * sum(CAST(price * 100 AS HUGEINT)) + count(price)) // (2 * count(price)) ELSE -((2 * (-sum(CAST(price * 100 AS HUGEINT))) + count(price)) // (2 * count(price))) END AS price_cents,
           CASE WHEN count(stock_quantity) = 0 THEN NULL WHEN sum(CAST(stock_quantity AS HUGEINT)) >= 0 THEN (2 * sum(CAST(stock_quantity AS HUGEINT)) + count(stock_quantity)) // (2 * count(stock_quantity)) ELSE -((2 * (-sum(CAST(stock_quantity AS HUGEINT))) + count(stock_quantity)) // (2 * count(stock_quantity))) END AS stock,
           CASE WHEN count(weight_kg) = 0 THEN NULL WHEN sum(CAST(weight_kg * 100 AS HUGEINT)) >= 0 THEN (2 * sum(CAST(weight_kg * 100 AS HUGEINT)) + count(weight_kg)) // (2 * count(weight_kg)) ELSE -((2 * (-sum(CAST(weight_kg * 100 AS HUGEINT))) + count(weight_kg)) // (2 * count(weight_kg))) END AS weight_cents
    FROM product_catalog
)
SELECT product_id, product_name, category,
       coalesce(price, CAST(m.price_cents AS DECIMAL(38,0)) / 100)::DECIMAL(10,2) AS price,
       coalesce(stock_quantity, m.stock)::INTEGER AS stock_quantity,
       supplier_id,
       coalesce(weight_kg, CAST(m.weight_cents AS DECIMAL(38,0)) / 100)::DECIMAL(8,2) AS weight_kg,
       is_active, last_updated
FROM product_catalog, m
