WITH judged AS (
    SELECT minutes, domain, date_trunc('hour', event_time) AS time_start,
           broker_time >= time_start + to_minutes(60 + minutes) AS late
    FROM $events, (VALUES (0), (1), (10), (30), (60), (360), (1440)) AS choices(minutes)
)
SELECT minutes * 60 AS lateness_seconds, count(*) FILTER (late) AS late_events, late_events / count(*) AS late_share,
       count(DISTINCT (domain, time_start)) FILTER (late) AS low_counts,
       low_counts / count(DISTINCT (domain, time_start)) AS low_share
FROM judged
GROUP BY minutes
