-- Rows per table of the workload.
SELECT 'customer_records' AS table_name, count(*) AS row_count FROM customer_records
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'check_rules', count(*) FROM check_rules
UNION ALL SELECT 'check_results', count(*) FROM check_results
UNION ALL SELECT 'cleaning_jobs', count(*) FROM cleaning_jobs
UNION ALL SELECT 'job_runs', count(*) FROM job_runs
UNION ALL SELECT 'profile_store', count(*) FROM profile_store
