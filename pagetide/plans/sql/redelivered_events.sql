SELECT min(seq) AS first_seq, max(seq) AS last_seq, domain, page_id, event_time, count(*) AS copies,
       (epoch_us(max(broker_time)) - epoch_us(min(broker_time))) // 1000 AS spread_ms
FROM $events
GROUP BY event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
HAVING copies > 1
