-- The two rows of each hour of the enclosing query's "counted" events.
WITH counts AS (
    SELECT date_trunc('hour', event_time) AS time_start, domain, bots_only,
           count(*) FILTER (user_is_bot OR NOT bots_only) AS page_count
    FROM counted, (VALUES (false), (true)) AS kinds(bots_only)
    GROUP BY ALL
)
SELECT time_start, time_start + INTERVAL 1 HOUR AS time_end, bots_only,
       coalesce(list({'domain': domain, 'page_count': page_count} ORDER BY domain) FILTER (page_count > 0),
           []) AS statistics
FROM counts
GROUP BY time_start, bots_only
