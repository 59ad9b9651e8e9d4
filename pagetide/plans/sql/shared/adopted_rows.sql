-- The rows of the five keyed tables after the stored ones were adopted and the flat topic was consumed.
WITH valid AS $flat_events
SELECT * FROM $keyed_rows
UNION ALL BY NAME
SELECT 'users' AS table_name, s.* REPLACE (s.event_time AT TIME ZONE 'UTC' AS event_time)
FROM stored_users s ANTI JOIN valid USING (user_id)
UNION ALL BY NAME
SELECT 'page_by_id' AS table_name, * FROM stored_pages ANTI JOIN valid USING (domain, page_id)
UNION ALL BY NAME
SELECT 'domains' AS table_name, * FROM stored_domains ANTI JOIN valid USING (domain)
