SELECT domain, count(*) FILTER (action <> 'inserted') AS stored_count,
       count(*) FILTER (action = 'inserted') AS new_pages,
       count(*) AS article_count
FROM $catalog
GROUP BY domain
