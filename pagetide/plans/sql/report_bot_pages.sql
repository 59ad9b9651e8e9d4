SELECT TIMESTAMP '2024-01-30 06:00:00' AS time_start, TIMESTAMP '2024-01-30 12:00:00' AS time_end,
       domain, count(*) AS created_by_bots
FROM $events
WHERE user_is_bot AND event_time >= time_start AND event_time < time_end
GROUP BY domain
