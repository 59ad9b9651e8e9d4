WITH marked AS (
    SELECT *, user_name IS DISTINCT FROM lag(user_name) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS renamed
    FROM $events WHERE user_id <> 0
), numbered AS (
    SELECT *, CAST(count(*) FILTER (renamed) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS INTEGER) AS version
    FROM marked
)
SELECT user_id, version, user_name, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, count(*) AS event_count
FROM numbered
GROUP BY user_id, version, user_name
