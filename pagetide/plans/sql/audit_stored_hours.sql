WITH hours AS $hours
SELECT time_start, time_end,
       CASE WHEN time_end = time_start + INTERVAL 1 HOUR THEN 'hour' WHEN time_end < time_start THEN 'reversed'
            ELSE 'stretched' END AS span_kind,
       time_start < time_end
           AND EXISTS (FROM hours m WHERE m.time_start = h.time_end AND m.time_end = h.time_start) AS overwritten,
       CAST(sum(coalesce(list_sum(map_values(statistics)), 0)) FILTER (NOT bots_only) AS BIGINT) AS page_total,
       CAST(sum(coalesce(list_sum(map_values(statistics)), 0)) FILTER (bots_only) AS BIGINT) AS bot_total,
       len(list_distinct(flatten(list(coalesce(map_keys(statistics), []))))) AS domain_count
FROM hours h
GROUP BY time_start, time_end
