SELECT seq, event_time, domain, user_name, user_id, user_is_bot, page_id, page_title,
       CAST(event_time AS DATE) AS event_date
FROM $raw_records
WHERE COLUMNS(*) IS NOT NULL
