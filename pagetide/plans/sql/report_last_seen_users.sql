SELECT range_start, range_end, user_id, user_name, event_time AT TIME ZONE 'UTC' AS event_time
FROM $ranges JOIN stored_users u ON u.event_time AT TIME ZONE 'UTC' BETWEEN first_time AND last_time
