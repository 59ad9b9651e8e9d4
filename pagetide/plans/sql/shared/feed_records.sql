-- Every message of the feed with its flat fields.
WITH records AS (
    SELECT capture_id, frame_no, payload AS text FROM $frames WHERE frame_type = 'message' AND payload IS NOT NULL
)
SELECT * FROM $raw_fields
