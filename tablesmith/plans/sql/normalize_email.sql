-- Customers with an email, the email trimmed of spaces and lower-cased.
SELECT customer_id, lower(trim(email, ' ')) AS email, first_name, last_name
FROM customer_records WHERE email IS NOT NULL
