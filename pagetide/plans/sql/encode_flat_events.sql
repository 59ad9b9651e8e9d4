SELECT seq, CAST(NULL AS VARCHAR) AS record_key,
       '{' || concat_ws(',',
           '"event_time":"' || strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '"',
           '"domain":' || to_json(domain),
           '"user_name":' || to_json(user_name),
           '"user_id":' || user_id,
           '"user_is_bot":' || user_is_bot,
           '"page_id":' || page_id,
           '"page_title":' || to_json(page_title)
       ) || '}' AS payload
FROM page_events
