SELECT date_trunc('hour', event_time) AS time_start, time_start + INTERVAL 1 HOUR AS time_end, domain,
       count(*) AS page_count
FROM $events
WHERE event_time >= TIMESTAMP '2024-01-30 06:00:00' AND event_time < TIMESTAMP '2024-01-30 12:00:00'
GROUP BY time_start, domain
