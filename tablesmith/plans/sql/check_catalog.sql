-- All stored rules as stored.
SELECT check_id, check_name, table_name, column_name, check_type, severity, is_active, created_at FROM check_rules
