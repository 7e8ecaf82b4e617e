-- Customer ids that share an email, or name and phone, directly or through others, are one person.
WITH RECURSIVE keys AS (
    SELECT DISTINCT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS key
    FROM customer_records
    WHERE customer_id IS NOT NULL AND trim(email, ' ') <> ''
    UNION
    SELECT DISTINCT customer_id, 'person',
           lower(trim(first_name, ' ')) || chr(31) || lower(trim(last_name, ' ')) || chr(31) || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM customer_records
    WHERE customer_id IS NOT NULL AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
      AND regexp_replace(phone, '[^0-9]', '', 'g') <> ''
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keys a JOIN keys b USING (kind, key)
),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM customer_records WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT customer_id, min(other) AS person_id FROM reached GROUP BY customer_id
