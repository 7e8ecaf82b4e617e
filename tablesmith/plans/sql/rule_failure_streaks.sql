-- Every stored rule with its longest run of consecutive FAILED results and the run still open
-- at its latest result (results with a time, each result once, ordered by time then id).
WITH res AS (
    SELECT DISTINCT check_id, execution_time, result_id, status FROM check_results
    WHERE execution_time IS NOT NULL
),
seq AS (
    SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY execution_time, result_id) AS rn FROM res
),
failed AS (
    SELECT check_id, rn, rn - row_number() OVER (PARTITION BY check_id ORDER BY rn) AS grp
    FROM seq WHERE status = 'FAILED'
),
runs AS (
    SELECT check_id, grp, count(*) AS len, max(rn) AS last_rn FROM failed GROUP BY check_id, grp
),
per_rule AS (
    SELECT check_id, count(*) AS result_count, max(rn) AS last_rn FROM seq GROUP BY check_id
),
streaks AS (
    SELECT p.check_id, p.result_count,
           coalesce(max(r.len), 0) AS longest_failed_streak,
           coalesce(max(CASE WHEN r.last_rn = p.last_rn THEN r.len END), 0) AS current_failed_streak
    FROM per_rule p LEFT JOIN runs r ON p.check_id = r.check_id
    GROUP BY p.check_id, p.result_count
)
SELECT k.check_id, k.check_name, k.table_name,
       coalesce(s.result_count, 0) AS result_count,
       coalesce(s.longest_failed_streak, 0) AS longest_failed_streak,
       coalesce(s.current_failed_streak, 0) AS current_failed_streak
FROM check_rules k LEFT JOIN streaks s ON k.check_id = s.check_id
