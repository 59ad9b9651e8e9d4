SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS position, seq, page_id, page_title, event_time
FROM $events
WHERE user_id IN (SELECT user_id FROM report_requests WHERE route = 'pages_by_user')
