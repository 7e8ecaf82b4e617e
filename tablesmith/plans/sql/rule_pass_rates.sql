-- Every stored rule with its result counts over the whole log, each result once.
WITH res AS (SELECT DISTINCT result_id, check_id, status, failure_rate FROM check_results),
per_rule AS (
    SELECT check_id, count(*) AS result_count, count(*) FILTER (WHERE status = 'FAILED') AS failed_count,
           count(*) FILTER (WHERE status = 'PASSED') AS passed, (2 * sum(CAST(round(failure_rate * 100) AS BIGINT)) + count(failure_rate)) // (2 * count(failure_rate)) / 100.0 AS avg_rate
    FROM res GROUP BY check_id
)
SELECT k.check_id, k.check_name, k.table_name, k.check_type,
       coalesce(p.result_count, 0) AS result_count, coalesce(p.failed_count, 0) AS failed_count,
       CASE WHEN coalesce(p.result_count, 0) = 0 THEN NULL
            ELSE (p.passed * 2000 + p.result_count) // (2 * p.result_count) / 10.0 END AS pass_share,
       p.avg_rate AS avg_failure_rate
FROM check_rules k LEFT JOIN per_rule p ON k.check_id = p.check_id
