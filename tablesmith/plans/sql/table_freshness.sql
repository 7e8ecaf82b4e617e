-- Per table named by a profile, a rule or a job's source: latest profile, check and successful cleaning time.
WITH profiled AS (SELECT table_name, max(profiled_at) AS t FROM profile_store GROUP BY table_name),
checked AS (
    SELECT k.table_name, max(r.execution_time) AS t
    FROM check_results r JOIN check_rules k ON r.check_id = k.check_id
    WHERE r.execution_time IS NOT NULL GROUP BY k.table_name
),
cleaned AS (
    SELECT j.source_table AS table_name, max(r.completed_at) AS t
    FROM job_runs r JOIN cleaning_jobs j ON r.job_id = j.job_id
    WHERE r.status = 'SUCCESS' GROUP BY j.source_table
),
names AS (SELECT table_name FROM profiled UNION SELECT table_name FROM checked UNION SELECT table_name FROM cleaned
          UNION SELECT table_name FROM check_rules UNION SELECT source_table FROM cleaning_jobs)
SELECT n.table_name, p.t AS last_profiled_at, c.t AS last_checked_at, l.t AS last_cleaned_at
FROM names n LEFT JOIN profiled p ON n.table_name = p.table_name
LEFT JOIN checked c ON n.table_name = c.table_name
LEFT JOIN cleaned l ON n.table_name = l.table_name
