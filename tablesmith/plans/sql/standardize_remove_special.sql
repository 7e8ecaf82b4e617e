-- Customers with everything but ASCII letters, digits and spaces removed from phone.
SELECT customer_id, email, first_name, last_name, regexp_replace(phone, '[^a-zA-Z0-9 ]', '', 'g') AS phone,
       signup_date, country, status, lifetime_value
FROM customer_records
