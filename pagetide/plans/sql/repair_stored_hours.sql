WITH hours AS $hours,
spans AS (
    SELECT time_start, time_end, domain, max(n) FILTER (NOT bots_only) AS pages,
           coalesce(max(n) FILTER (bots_only), 0) AS bots
    FROM $hour_entries
    GROUP BY ALL
),
damaged AS (
    SELECT time_start FROM hours GROUP BY time_start, time_end HAVING count(*) < 2
    UNION
    SELECT time_end FROM hours m
    WHERE time_end < time_start
      AND EXISTS (FROM hours h WHERE h.time_start = m.time_end AND h.time_end = m.time_start)
)
SELECT time_start, time_start + INTERVAL 1 HOUR AS time_end, domain,
       CAST(sum(greatest(pages, bots)) AS BIGINT) AS page_count, CAST(sum(bots) AS BIGINT) AS bot_count,
       time_start NOT IN (FROM damaged) AS is_complete
FROM spans
GROUP BY time_start, domain
HAVING page_count > 0
