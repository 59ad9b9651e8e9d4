WITH days AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM $events WHERE user_id <> 0 AND NOT user_is_bot
), cohorts AS (
    SELECT user_id, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM days
    GROUP BY user_id
)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_offset, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (user_id)
GROUP BY cohort_date, day_offset, cohort_size
