WITH stored AS (
    SELECT domain, user_is_bot, page_id, true AS in_first_run FROM $flat_events
    UNION ALL
    SELECT domain, user_is_bot, page_id, false
    FROM (SELECT event_time, domain, user_name, user_is_bot, page_id, page_title FROM $raw_records)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT domain, count(*) FILTER (in_first_run) AS first_run_count, count(*) AS page_count,
       count(*) FILTER (user_is_bot) AS bot_count, count(DISTINCT page_id) AS article_count
FROM stored
GROUP BY domain
