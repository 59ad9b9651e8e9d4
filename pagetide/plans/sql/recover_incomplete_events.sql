WITH known AS (
    SELECT *,
           last_value(user_name IGNORE NULLS) OVER by_user AS known_name,
           last_value(user_is_bot IGNORE NULLS) OVER by_user AS known_flag,
           last_value(page_title IGNORE NULLS) OVER (PARTITION BY domain, page_id ORDER BY seq) AS known_title
    FROM page_events
    WINDOW by_user AS (PARTITION BY user_id ORDER BY seq)
), filled AS (
    SELECT e.seq, coalesce(e.event_time, e.broker_time) AS event_time, e.domain,
           CASE WHEN e.user_id <> 0 THEN coalesce(e.known_name, u.user_name) ELSE e.user_name END AS user_name,
           e.user_id,
           CASE WHEN e.user_id <> 0 THEN e.known_flag ELSE e.user_is_bot END AS user_is_bot,
           e.page_id,
           CASE WHEN e.domain IS NULL OR e.page_id IS NULL THEN e.page_title
                ELSE coalesce(e.known_title, p.page_title) END AS page_title
    FROM known e
    LEFT JOIN stored_users u ON u.user_id = e.user_id
    LEFT JOIN stored_pages p ON p.domain = e.domain AND p.page_id = e.page_id
    WHERE e.seq NOT IN (SELECT seq FROM $events)
)
SELECT *, event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL AND user_id IS NOT NULL
          AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL AS recovered
FROM filled
