-- Per day of the results' times: late and missing deliveries, delays, and the last delivery.
WITH first AS (SELECT result_id, min(delivered_at) AS delivered_at FROM result_deliveries GROUP BY result_id),
timed AS (
    SELECT CAST(r.execution_time AS DATE) AS check_date, f.delivered_at,
           date_diff('microsecond', r.execution_time, f.delivered_at) / 1000000.0 AS delay
    FROM (SELECT DISTINCT result_id, execution_time FROM check_results WHERE execution_time IS NOT NULL) r
    LEFT JOIN first f ON f.result_id = r.result_id
),
ranked AS (
    SELECT check_date, delay, row_number() OVER (PARTITION BY check_date ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY check_date) AS n
    FROM timed WHERE delay IS NOT NULL
),
slow AS (SELECT check_date, delay FROM ranked WHERE place = (95 * n + 99) // 100)
SELECT t.check_date, count(*) AS result_count, count(*) FILTER (WHERE t.delivered_at IS NULL) AS undelivered_count,
       count(*) FILTER (WHERE CAST(t.delivered_at AS DATE) > t.check_date) AS next_day_count,
       CAST(any_value(s.delay) AS DOUBLE) AS p95_delay_seconds, CAST(max(t.delay) AS DOUBLE) AS max_delay_seconds,
       max(t.delivered_at) AS last_delivered_at
FROM timed t LEFT JOIN slow s ON s.check_date = t.check_date GROUP BY t.check_date
