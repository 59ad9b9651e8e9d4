WITH bounds AS (
    SELECT date_trunc('hour', max(event_time)) - INTERVAL 7 HOUR AS time_start,
           time_start + INTERVAL 6 HOUR AS time_end FROM $events
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS position,
       user_id, arg_max(user_name, seq) AS user_name, time_start, time_end, count(*) AS page_count
FROM $events JOIN bounds ON event_time BETWEEN time_start AND time_end
GROUP BY user_id, time_start, time_end
QUALIFY position <= 20
