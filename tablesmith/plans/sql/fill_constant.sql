-- Customers with NULL country and status replaced by 'Unknown'.
SELECT customer_id, email, first_name, last_name, phone, signup_date,
       coalesce(country, 'Unknown') AS country, coalesce(status, 'Unknown') AS status, lifetime_value
FROM customer_records
