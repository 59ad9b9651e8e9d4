WITH calls AS (SELECT DISTINCT * FROM report_requests)
SELECT request_id, route,
       (SELECT '{"domains":' || to_json(coalesce(list(domain ORDER BY domain), [])) || '}'
           FROM stored_domains) AS document
FROM calls WHERE route = 'domains'
UNION ALL
SELECT request_id, route,
       '{"domain":' || to_json(domain) || ',"article_count":'
       || (SELECT count(*) FROM stored_pages p WHERE p.domain = c.domain) || '}'
FROM calls c WHERE route = 'article_count'
UNION ALL
SELECT request_id, route,
       CASE WHEN c.page_id IS NULL THEN NULL
            WHEN p.page_id IS NULL THEN '{"error":"Page not found"}'
            ELSE CAST(json_object('page_id', p.page_id, 'page_title', p.page_title, 'domain', p.domain) AS VARCHAR) END
FROM calls c LEFT JOIN stored_pages p ON p.page_id = c.page_id AND (c.domain IS NULL OR c.domain = p.domain)
WHERE route = 'page_by_id'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY p.domain) = 1
