-- Stored jobs: all, active and scheduled.
SELECT count(*) AS total_jobs, count(*) FILTER (WHERE is_active) AS active_jobs,
       count(*) FILTER (WHERE schedule IS NOT NULL) AS scheduled_jobs
FROM cleaning_jobs
