-- Customers per country and status: count, mean and total lifetime value.
SELECT country, status, count(*) AS customer_count, CAST(sum(lifetime_value) AS DOUBLE) / count(lifetime_value) AS avg_lifetime_value,
       sum(lifetime_value) AS total_lifetime_value
FROM customer_records WHERE country IS NOT NULL GROUP BY country, status
