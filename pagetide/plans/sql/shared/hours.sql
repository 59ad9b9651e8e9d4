-- The stored rollup, with times as plain UTC timestamps.
SELECT * REPLACE (time_start AT TIME ZONE 'UTC' AS time_start, time_end AT TIME ZONE 'UTC' AS time_end)
FROM stored_hours
