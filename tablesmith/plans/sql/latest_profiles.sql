-- The ten most recently profiled tables.
SELECT table_name, count(DISTINCT column_name) AS columns_profiled, max(profiled_at) AS last_profiled
FROM profile_store GROUP BY table_name
ORDER BY last_profiled DESC, table_name DESC LIMIT 10
