WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j
    FROM $frames
    WHERE frame_type = 'message' AND payload IS NOT NULL
)
SELECT capture_id, frame_no,
       CASE WHEN j IS NULL THEN 'skipped'
            WHEN json_exists(j, '$.meta.dt') AND json_exists(j, '$.meta.request_id') THEN 'sent'
            ELSE 'sent_unlabelled' END AS outcome,
       CASE WHEN json_type(j, '$.meta.dt') = 'VARCHAR' THEN j ->> '$.meta.dt' END AS meta_dt,
       CASE WHEN json_type(j, '$.meta.request_id') = 'VARCHAR' THEN j ->> '$.meta.request_id' END AS meta_request_id,
       CASE WHEN j IS NULL THEN payload END AS skipped_payload
FROM messages
