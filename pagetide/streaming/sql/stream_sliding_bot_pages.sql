SELECT date_trunc('hour', event_time) - to_hours(back) AS time_start, time_start + INTERVAL 6 HOUR AS time_end,
       domain, count(*) AS created_by_bots
FROM $events, range(6) AS offsets(back)
WHERE user_is_bot
GROUP BY time_start, domain
