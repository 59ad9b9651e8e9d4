SELECT range_start, range_end, user_id, arg_max(user_name, seq) AS user_name, count(*) AS page_count
FROM $ranges JOIN $events ON event_time BETWEEN first_time AND last_time
GROUP BY ALL
