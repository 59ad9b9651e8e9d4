SELECT domain, event_time AS silent_from, lead(event_time) OVER (PARTITION BY domain ORDER BY event_time) AS resumed_at
FROM (SELECT DISTINCT domain, event_time FROM $events)
QUALIFY coalesce(resumed_at, max(event_time) OVER ()) > event_time + INTERVAL 1 HOUR
