WITH records AS (SELECT 'raw_topic' AS topic, * FROM raw_topic UNION ALL SELECT 'flat_topic', * FROM flat_topic)
SELECT topic, partition_no, lag(offset_no) OVER w + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER w - 1 AS missing_count,
       (lag(broker_time) OVER w) AT TIME ZONE 'UTC' AS time_before, broker_time AT TIME ZONE 'UTC' AS time_after
FROM records
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY offset_no, seq)
QUALIFY missing_count > 0
