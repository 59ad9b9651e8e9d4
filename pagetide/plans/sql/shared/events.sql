-- The events that have all their fields, with times as plain UTC timestamps.
SELECT * REPLACE (broker_time AT TIME ZONE 'UTC' AS broker_time, event_time AT TIME ZONE 'UTC' AS event_time)
FROM page_events
WHERE COLUMNS(*) IS NOT NULL
