SELECT t.seq AS talk_seq, t.domain, t.page_id AS talk_page_id, s.page_id AS subject_page_id,
       (epoch_us(t.event_time) - epoch_us(s.event_time)) // 1000 AS wait_ms,
       s.user_id = t.user_id AND s.user_id <> 0 AS same_user
FROM $events t
LEFT JOIN $events s ON s.domain = t.domain AND 'Talk:' || s.page_title = t.page_title
                   AND s.event_time BETWEEN t.event_time - INTERVAL 1 HOUR AND t.event_time
WHERE starts_with(t.page_title, 'Talk:')
QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY s.event_time DESC, s.seq DESC) = 1
