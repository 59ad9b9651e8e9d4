SELECT seq, domain, event_time, date_trunc('hour', event_time) AS time_start,
       max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
FROM $events
QUALIFY frontier >= time_start + INTERVAL 70 MINUTE
