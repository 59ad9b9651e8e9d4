WITH asked AS (
    SELECT DISTINCT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS report_hour
    FROM report_requests WHERE route = 'pages_statistics'
), totals AS (
    SELECT report_hour, domain, sum(n) AS total
    FROM asked JOIN $hour_entries ON time_start >= report_hour - INTERVAL 6 HOUR AND time_start < report_hour
    WHERE bots_only AND time_end = time_start + INTERVAL 1 HOUR AND time_start = date_trunc('hour', time_start)
    GROUP BY ALL HAVING total > 0
)
SELECT report_hour,
       '{"time_start":"' || strftime(report_hour - INTERVAL 6 HOUR, '%H:%M') || '","time_end":"'
       || strftime(report_hour, '%H:%M')
       || '","statistics":['
       || coalesce(string_agg('{"domain":' || to_json(domain) || ',"created_by_bots":' || total || '}',
           ',' ORDER BY domain), '')
       || ']}' AS document
FROM asked LEFT JOIN totals USING (report_hour)
GROUP BY report_hour
