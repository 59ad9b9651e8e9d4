WITH messages AS $feed_records, valid AS (SELECT * FROM messages WHERE COLUMNS(*) IS NOT NULL)
SELECT CAST(opened_at AT TIME ZONE 'UTC' AS DATE) AS capture_date,
       count(DISTINCT capture_id) AS capture_count,
       count(f.frame_no) AS frame_count,
       count(m.is_json) AS message_count,
       count(*) FILTER (m.is_json) AS json_count,
       count(v.is_json) AS valid_count
FROM feed_captures
LEFT JOIN $frames f USING (capture_id)
LEFT JOIN messages m USING (capture_id, frame_no)
LEFT JOIN valid v USING (capture_id, frame_no)
GROUP BY ALL
