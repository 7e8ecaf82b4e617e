-- Customers with both an email and a phone.
SELECT customer_id, email, first_name, last_name, phone, signup_date, country, status, lifetime_value FROM customer_records WHERE email IS NOT NULL AND phone IS NOT NULL
