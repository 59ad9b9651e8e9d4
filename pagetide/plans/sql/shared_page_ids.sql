SELECT page_id, count(*) AS domain_count, list(domain ORDER BY domain) AS domains
FROM $catalog
GROUP BY page_id
HAVING domain_count > 1
