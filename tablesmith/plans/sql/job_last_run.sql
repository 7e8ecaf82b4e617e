-- Stored jobs with the latest end time of any of their runs.
SELECT j.job_id, j.job_name, j.source_table, j.target_table, j.transformation_type, j.schedule, j.is_active,
       l.last_run, j.created_at
FROM cleaning_jobs j LEFT JOIN (SELECT job_id, max(completed_at) AS last_run FROM job_runs GROUP BY job_id) l
  ON j.job_id = l.job_id
