WITH newest AS (SELECT * FROM $events QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1)
SELECT user_id, user_name, event_time, page_id, page_title,
       CASE WHEN user_id IN (SELECT user_id FROM stored_users) THEN 'updated' ELSE 'inserted' END AS action
FROM newest
UNION ALL
SELECT user_id, user_name, event_time AT TIME ZONE 'UTC', page_id, page_title, 'kept'
FROM stored_users ANTI JOIN newest USING (user_id)
