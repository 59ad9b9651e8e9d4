WITH marked AS (
    SELECT *, seq = max(seq) OVER slot AS kept, min(page_id) OVER slot <> max(page_id) OVER slot AS contested
    FROM $events
    WINDOW slot AS (PARTITION BY domain, event_time)
)
SELECT domain, CAST(event_time AS DATE) AS event_date, count(*) AS event_count, count(*) FILTER (kept) AS slot_count,
       count(*) FILTER (kept AND contested) AS contested_slots,
       count(DISTINCT page_id) - count(DISTINCT page_id) FILTER (kept) AS lost_pages
FROM marked
GROUP BY ALL
