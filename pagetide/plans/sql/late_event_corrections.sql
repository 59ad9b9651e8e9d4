SELECT time_start, domain, count(*) FILTER (NOT late) AS published_count, count(*) FILTER (late) AS late_count,
       count(*) AS page_count, count(*) FILTER (user_is_bot) AS bot_count, max(broker_time) AS settled_at
FROM (SELECT *, date_trunc('hour', event_time) AS time_start, broker_time >= time_start + INTERVAL 70 MINUTE AS late
    FROM $events)
GROUP BY ALL
HAVING late_count > 0
