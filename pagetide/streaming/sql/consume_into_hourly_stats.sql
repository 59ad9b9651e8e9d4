WITH counted AS $flat_events
SELECT * FROM $hour_lists WHERE time_end <= (SELECT max(event_time) FROM counted)
