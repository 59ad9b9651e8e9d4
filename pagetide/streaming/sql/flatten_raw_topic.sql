SELECT seq, event_time, domain, user_name, user_id, user_is_bot, page_id, page_title FROM $raw_records
