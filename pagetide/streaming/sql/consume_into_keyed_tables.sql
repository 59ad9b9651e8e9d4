WITH valid AS $flat_events
SELECT * FROM $keyed_rows
