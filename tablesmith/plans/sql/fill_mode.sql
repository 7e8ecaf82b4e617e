-- Customers with NULL country and status replaced by the most frequent value (ties: smallest).
WITH cm AS (SELECT country AS v FROM customer_records WHERE country IS NOT NULL
            GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 1),
     sm AS (SELECT status AS v FROM customer_records WHERE status IS NOT NULL
            GROUP BY status ORDER BY count(*) DESC, status ASC LIMIT 1)
SELECT customer_id, email, first_name, last_name, phone, signup_date,
       coalesce(country, (SELECT v FROM cm)) AS country, coalesce(status, (SELECT v FROM sm)) AS status,
       lifetime_value
FROM customer_records
