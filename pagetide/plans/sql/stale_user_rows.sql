WITH writes AS (
    SELECT user_id, seq, event_time, page_id, page_title FROM $events
    UNION ALL
    SELECT user_id, NULL, event_time AT TIME ZONE 'UTC', page_id, page_title FROM stored_users
), standing AS (
    FROM writes QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC NULLS LAST) = 1
), newest AS (
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT user_id,
       s.seq AS standing_seq, s.event_time AS standing_time, s.page_id AS standing_page_id,
       s.page_title AS standing_title,
       n.seq AS newest_seq, n.event_time AS newest_time, n.page_id AS newest_page_id, n.page_title AS newest_title
FROM standing s JOIN newest n USING (user_id)
WHERE s.event_time < n.event_time
