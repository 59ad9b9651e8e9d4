SELECT DISTINCT request_id, r.user_id,
       '{"user_id":' || r.user_id || ',"pages":[' || CASE WHEN u.user_id IS NULL THEN '' ELSE CAST(json_object(
           'page_id', u.page_id,
           'page_title', u.page_title,
           'time', replace(strftime(u.event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
       ) AS VARCHAR) END || ']}' AS document
FROM report_requests r LEFT JOIN stored_users u ON u.user_id = r.user_id
WHERE route = 'pages_by_user'
