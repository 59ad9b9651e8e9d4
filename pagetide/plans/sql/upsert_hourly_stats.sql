WITH counted AS $events, recounted AS $hour_lists, kept AS (FROM $hours ANTI JOIN recounted USING (time_start))
SELECT *, CASE WHEN time_start IN (SELECT time_start FROM $hours) THEN 'replaced' ELSE 'inserted' END AS action
FROM recounted
UNION ALL
SELECT time_start, time_end, bots_only,
       coalesce(list_sort([{'domain': e.key, 'page_count': e.value} FOR e IN map_entries(statistics)]), []), 'kept'
FROM kept
