SELECT r.request_id, r.page_id, c.domain IS NOT NULL AS found, c.domain, c.page_title
FROM report_requests r
LEFT JOIN $catalog c ON c.page_id = r.page_id AND (r.domain IS NULL OR r.domain = c.domain)
WHERE r.route = 'page_by_id' AND r.page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY c.domain) = 1
