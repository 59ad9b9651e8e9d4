SELECT date_trunc('hour', event_time) AS time_start, domain,
       count(*) FILTER (broker_time < TIMESTAMP '2024-01-24 12:30:00') AS count_at_stop,
       count(*) AS page_count, count(*) FILTER (user_is_bot) AS bot_count
FROM $events
GROUP BY ALL
