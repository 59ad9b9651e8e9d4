-- The flat fields of the raw JSON "text" in the enclosing query's "records".
SELECT * EXCLUDE (text, j), j IS NOT NULL AS is_json,
       CASE WHEN regexp_matches(j ->> '/meta/dt', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d') THEN
           date_trunc('millisecond', try_cast(j ->> '/meta/dt' AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS event_time,
       j ->> '/meta/domain' AS domain,
       j ->> '/performer/user_text' AS user_name,
       coalesce(CASE WHEN json_type(j, '/performer/user_id') LIKE '%BIGINT' THEN
           try_cast(j ->> '/performer/user_id' AS BIGINT) END, 0) AS user_id,
       CASE WHEN json_type(j, '/performer/user_is_bot') = 'BOOLEAN' THEN
           (j ->> '/performer/user_is_bot') = 'true' END AS user_is_bot,
       CASE WHEN json_type(j, '/page_id') LIKE '%BIGINT' THEN try_cast(j ->> '/page_id' AS BIGINT) END AS page_id,
       j ->> '/page_title' AS page_title
FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS j FROM records)
