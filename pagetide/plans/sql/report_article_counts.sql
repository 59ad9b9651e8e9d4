SELECT domain, count(page_id) AS article_count
FROM (SELECT DISTINCT domain FROM report_requests WHERE route = 'article_count' AND domain IS NOT NULL)
LEFT JOIN $catalog USING (domain)
GROUP BY domain
