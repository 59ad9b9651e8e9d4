SELECT domain, page_title, count(DISTINCT page_id) AS creations, count(DISTINCT user_id) AS user_count,
       min(event_time) AS first_time, max(event_time) AS last_time,
       last(page_id ORDER BY event_time, page_id) AS last_page_id
FROM $events
GROUP BY ALL
HAVING creations > 1
