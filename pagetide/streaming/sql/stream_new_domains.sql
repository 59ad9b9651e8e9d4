SELECT domain, seq, event_time, user_id, page_title
FROM $events ANTI JOIN stored_domains USING (domain)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY seq) = 1
