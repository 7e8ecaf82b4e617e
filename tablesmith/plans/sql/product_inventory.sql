-- Active products per category: count, stock, mean price and stock value.
SELECT category, count(*) AS product_count, sum(stock_quantity)::BIGINT AS total_stock,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price, sum(price * stock_quantity) AS inventory_value
FROM product_catalog WHERE is_active GROUP BY category
