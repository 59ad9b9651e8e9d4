WITH flattened AS (
    SELECT seq, event_time, domain, user_name, user_id, user_is_bot, page_id, page_title FROM $raw_records
), valid AS (
    SELECT * REPLACE ([1, seq] AS seq) FROM $flat_events
    UNION ALL BY NAME
    SELECT * REPLACE ([2, seq] AS seq) FROM flattened WHERE COLUMNS(*) IS NOT NULL
)
SELECT * FROM $keyed_rows
