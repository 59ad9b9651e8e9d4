WITH RECURSIVE uses AS (SELECT user_id, user_name, count(*) AS pages FROM $events WHERE user_id <> 0 GROUP BY ALL),
links AS (SELECT a.user_id AS src, b.user_id AS dst FROM uses a JOIN uses b USING (user_name) WHERE user_name <> ''),
reach(user_id, other) AS (
    SELECT user_id, user_id FROM uses UNION SELECT user_id, dst FROM reach JOIN links ON src = other
)
SELECT reach.user_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       CAST(sum(pages) AS BIGINT) AS group_pages
FROM reach JOIN uses ON uses.user_id = other
GROUP BY reach.user_id
