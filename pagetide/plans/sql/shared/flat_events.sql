-- The valid events of the flat topic.
WITH records AS (
    SELECT seq, CASE WHEN json_valid(text) THEN text END AS j
    FROM (SELECT seq, try(decode(payload)) AS text FROM flat_topic)
), fields AS (
    SELECT seq,
           try_cast(j ->> 'event_time' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time,
           j ->> 'domain' AS domain,
           j ->> 'user_name' AS user_name,
           coalesce(CASE WHEN json_type(j, '/user_id') LIKE '%BIGINT' THEN try_cast(j ->> 'user_id' AS BIGINT) END,
               0) AS user_id,
           CASE WHEN json_type(j, '/user_is_bot') = 'BOOLEAN' THEN (j ->> 'user_is_bot') = 'true' END AS user_is_bot,
           CASE WHEN json_type(j, '/page_id') LIKE '%BIGINT' THEN try_cast(j ->> 'page_id' AS BIGINT) END AS page_id,
           j ->> 'page_title' AS page_title
    FROM records
)
SELECT * FROM fields WHERE COLUMNS(*) IS NOT NULL
