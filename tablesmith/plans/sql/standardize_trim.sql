-- Customers with first_name stripped of surrounding spaces.
SELECT customer_id, email, trim(first_name, ' ') AS first_name, last_name, phone, signup_date, country, status,
       lifetime_value
FROM customer_records
