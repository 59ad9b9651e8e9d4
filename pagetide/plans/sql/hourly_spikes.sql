WITH users AS (
    SELECT domain, date_trunc('hour', event_time) AS time_start, user_id, count(*) AS n,
           count(*) FILTER (user_is_bot) AS bots
    FROM $events GROUP BY ALL
), hours AS (
    SELECT domain, time_start, CAST(sum(n) AS BIGINT) AS page_count, CAST(sum(bots) AS BIGINT) AS bot_count,
           first(user_id ORDER BY n DESC, user_id) AS top_user_id, max(n) AS top_user_pages
    FROM users GROUP BY ALL
)
SELECT domain, time_start, page_count,
       (SELECT coalesce(sum(b.page_count), 0) / 24 FROM hours b
        WHERE b.domain = h.domain AND b.time_start >= h.time_start - INTERVAL 24 HOUR
        AND b.time_start < h.time_start) AS baseline,
       bot_count, top_user_id, top_user_pages
FROM hours h
WHERE page_count >= 10 AND page_count > 4 * baseline
