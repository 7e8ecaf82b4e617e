-- Distinct names of profiled tables.
SELECT DISTINCT table_name FROM profile_store
