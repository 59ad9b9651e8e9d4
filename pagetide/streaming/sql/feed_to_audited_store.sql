WITH valid AS (SELECT *, [capture_id, frame_no] AS seq FROM $feed_records WHERE COLUMNS(*) IS NOT NULL),
stored AS (
    SELECT table_name FROM $keyed_rows
    UNION ALL
    SELECT 'hourly_counts' FROM valid GROUP BY date_trunc('hour', event_time), domain
)
SELECT table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS unexpected_rows
FROM stored
GROUP BY table_name
