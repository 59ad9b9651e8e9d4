WITH new_pages AS (
    SELECT domain, page_id, CAST(min(event_time) AS DATE) AS first_date
    FROM $events ANTI JOIN stored_pages USING (domain, page_id) GROUP BY ALL
)
SELECT d.domain, event_date, count(*) FILTER (first_date = event_date) AS new_pages,
       count(first_date) + (SELECT count(*) FROM stored_pages s WHERE s.domain = d.domain) AS article_count
FROM (SELECT DISTINCT domain, CAST(event_time AS DATE) AS event_date FROM $events) d
LEFT JOIN new_pages n ON n.domain = d.domain AND first_date <= event_date
GROUP BY d.domain, event_date
