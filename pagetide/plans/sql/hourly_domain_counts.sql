SELECT date_trunc('hour', event_time) AS time_start, time_start + INTERVAL 1 HOUR AS time_end, domain,
       count(*) AS page_count, count(*) FILTER (user_is_bot) AS bot_count
FROM $events
GROUP BY time_start, domain
