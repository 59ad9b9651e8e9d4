SELECT seq, partition_no, offset_no,
       CASE WHEN NOT is_json THEN 'not_json'
            WHEN event_time IS NULL THEN 'event_time'
            WHEN domain IS NULL THEN 'domain'
            WHEN user_name IS NULL THEN 'user_name'
            WHEN user_is_bot IS NULL THEN 'user_is_bot'
            WHEN page_id IS NULL THEN 'page_id'
            WHEN page_title IS NULL THEN 'page_title' END AS reason
FROM $raw_records
WHERE reason IS NOT NULL
