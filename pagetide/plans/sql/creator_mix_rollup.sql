SELECT ['day_domain', 'day', 'domain', 'total'][grouping(event_date, domain) + 1] AS level, event_date, domain,
       count(*) AS page_count, count(*) FILTER (user_is_bot) AS bot_count,
       count(*) FILTER (NOT user_is_bot AND user_id = 0) AS anonymous_count,
       count(*) FILTER (NOT user_is_bot AND user_id <> 0) AS human_count,
       count(DISTINCT nullif(user_id, 0)) AS user_count
FROM (SELECT *, CAST(event_time AS DATE) AS event_date FROM $events)
GROUP BY CUBE (event_date, domain)
HAVING page_count > 0
