WITH asked AS (
    SELECT DISTINCT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS report_hour
    FROM report_requests WHERE route = 'domain_statistics'
), entries AS (
    SELECT time_start,
           '{"time_start":"' || strftime(time_start, '%H:%M') || '","time_end":"' || strftime(time_end, '%H:%M')
           || '","statistics":[' || string_agg('{' || to_json(domain) || ':' || n || '}', ',' ORDER BY domain)
           || ']}' AS entry
    FROM $hour_entries
    WHERE NOT bots_only AND n IS NOT NULL AND time_end = time_start + INTERVAL 1 HOUR
    GROUP BY time_start, time_end
)
SELECT report_hour, '[' || coalesce(string_agg(entry, ',' ORDER BY time_start), '') || ']' AS document
FROM asked LEFT JOIN entries ON date_diff('minute', time_start, report_hour) IN (60, 120, 180, 240, 300, 360)
GROUP BY report_hour
