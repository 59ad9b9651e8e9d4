SELECT user_id, CAST(event_time AS DATE) AS event_date, arg_max(user_name, seq) AS user_name, count(*) AS page_count,
       list(page_title ORDER BY seq) AS page_titles
FROM $events
GROUP BY ALL
