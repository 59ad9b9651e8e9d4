SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS time_start, arg_max(user_name, seq) AS user_name,
       count(DISTINCT (domain, page_id)) AS distinct_pages
FROM $events
WHERE user_id <> 0 AND NOT user_is_bot
GROUP BY ALL
HAVING distinct_pages >= 8
