WITH hours AS (
    SELECT seq, domain, user_is_bot, date_trunc('hour', event_time) AS time_start,
           lag(date_trunc('hour', event_time)) OVER (ORDER BY seq) AS previous
    FROM $events
), numbered AS (
    SELECT *, count(*) FILTER (time_start <> previous) OVER (ORDER BY seq) AS run FROM hours
), runs AS (
    SELECT run, time_start, lead(time_start) OVER (ORDER BY run) AS time_end
    FROM (SELECT DISTINCT run, time_start FROM numbered)
), fates AS (
    SELECT run,
           CASE WHEN time_end IS NULL OR run < max(run) OVER (PARTITION BY time_start, time_end) THEN 'lost'
                WHEN time_end = time_start + INTERVAL 1 HOUR THEN 'reported'
                ELSE 'stranded' END AS fate
    FROM runs
)
SELECT time_start, domain, count(*) AS page_count, count(*) FILTER (user_is_bot) AS bot_count,
       count(*) FILTER (fate = 'reported') AS reported_count,
       count(*) FILTER (fate = 'reported' AND user_is_bot) AS reported_bots,
       count(*) FILTER (fate = 'stranded') AS stranded_count,
       count(*) FILTER (fate = 'lost') AS lost_count
FROM numbered JOIN fates USING (run)
GROUP BY time_start, domain
