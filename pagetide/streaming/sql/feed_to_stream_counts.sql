WITH messages AS (
    SELECT is_json,
           CASE WHEN is_json THEN json_exists(payload, '$.meta.dt') AND json_exists(payload, '$.meta.request_id')
               END AS is_labelled,
           event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL AND user_is_bot IS NOT NULL
               AND page_id IS NOT NULL AND page_title IS NOT NULL AS is_valid
    FROM $feed_records JOIN $frames USING (capture_id, frame_no)
), counted(stage, metric) AS (
    SELECT 'publish', CASE WHEN is_labelled THEN 'sent' WHEN is_json THEN 'sent_unlabelled' ELSE 'skipped' END
    FROM messages
    UNION ALL
    SELECT 'flatten', CASE WHEN is_valid THEN 'complete' ELSE 'incomplete' END FROM messages WHERE is_json
    UNION ALL
    SELECT 'consumer', CASE WHEN is_valid THEN 'stored' ELSE 'quarantined' END FROM messages WHERE is_json
)
SELECT stage, metric, count(*) AS count FROM counted GROUP BY ALL
