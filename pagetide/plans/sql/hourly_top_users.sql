WITH counted AS (
    SELECT *, date_trunc('hour', event_time) + to_hours(ahead) AS report_hour
    FROM $events, range(0, 9) AS offsets(ahead)
    WHERE event_time BETWEEN report_hour - INTERVAL 7 HOUR AND report_hour - INTERVAL 1 HOUR
)
SELECT report_hour,
       CAST(row_number() OVER (PARTITION BY report_hour ORDER BY count(*) DESC, user_id) AS INTEGER) AS position,
       user_id, arg_max(user_name, seq) AS user_name, count(*) AS page_count
FROM counted
GROUP BY report_hour, user_id
QUALIFY position <= 20
