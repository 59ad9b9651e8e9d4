WITH numbered AS (
    SELECT *, CAST(event_time AS DATE) AS event_date,
           (row_number() OVER (PARTITION BY user_id, event_date ORDER BY seq) + 999) // 1000 AS part
    FROM $events
)
SELECT user_id, event_date, part, list(page_title ORDER BY seq) AS page_titles FROM numbered GROUP BY ALL
