WITH marked AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq) + INTERVAL 30 MINUTE < event_time
               AS opens
    FROM $events WHERE user_id <> 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS session FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS page_count,
       count(*) FILTER (user_is_bot) AS bot_count, count(DISTINCT domain) AS domain_count
FROM numbered
GROUP BY user_id, session
