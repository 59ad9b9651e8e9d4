SELECT domain, event_time, page_id, user_is_bot
FROM $events
QUALIFY row_number() OVER (PARTITION BY domain, event_time ORDER BY seq DESC) = 1
