SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS position,
       user_id, arg_max(user_name, seq) AS user_name,
       TIMESTAMP '2024-01-30 05:00:00' AS time_start, TIMESTAMP '2024-01-30 11:00:00' AS time_end,
       list(page_title ORDER BY seq) AS page_titles, count(*) AS page_count
FROM $events
WHERE event_time BETWEEN time_start AND time_end
GROUP BY user_id
QUALIFY position <= 20
