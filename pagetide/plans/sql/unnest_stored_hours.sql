WITH domains AS (SELECT DISTINCT time_start, time_end, domain FROM $hour_entries WHERE n IS NOT NULL)
SELECT d.*,
       CASE WHEN e.bots_only IS NOT NULL THEN coalesce(e.statistics[domain], 0) END AS page_count,
       CASE WHEN b.bots_only IS NOT NULL THEN coalesce(b.statistics[domain], 0) END AS bot_count
FROM domains d
LEFT JOIN $hours e ON (e.time_start, e.time_end, e.bots_only) = (d.time_start, d.time_end, false)
LEFT JOIN $hours b ON (b.time_start, b.time_end, b.bots_only) = (d.time_start, d.time_end, true)
