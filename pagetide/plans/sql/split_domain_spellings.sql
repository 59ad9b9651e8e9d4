WITH counts AS (SELECT domain, lower(trim(domain, ' ')) AS host, count(*) AS page_count FROM $events GROUP BY ALL)
SELECT domain, first_value(domain) OVER (PARTITION BY host ORDER BY page_count DESC, domain) AS usual_spelling,
       page_count, page_count / sum(page_count) OVER (PARTITION BY host) AS page_share
FROM counts
QUALIFY count(*) OVER (PARTITION BY host) > 1
