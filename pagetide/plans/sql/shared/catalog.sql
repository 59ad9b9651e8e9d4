-- The stored pages with the events merged in.
WITH newest AS (SELECT domain, page_id, arg_max(page_title, seq) AS page_title FROM $events GROUP BY ALL)
SELECT domain, page_id, coalesce(n.page_title, s.page_title) AS page_title,
       CASE WHEN s.page_id IS NULL THEN 'inserted'
            WHEN n.page_id IS NOT NULL AND n.page_title IS DISTINCT FROM s.page_title THEN 'updated'
            ELSE 'kept' END AS action
FROM stored_pages s FULL JOIN newest n USING (domain, page_id)
