WITH delays AS (
    SELECT date_trunc('hour', broker_time) AS arrival_hour,
           CAST(floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000) AS BIGINT) AS delay
    FROM $events
), hours AS (
    SELECT arrival_hour, count(*) AS n, count(*) FILTER (delay < 0) AS early_count,
           count(*) FILTER (delay > 600000) AS over_ten_minutes, list(delay ORDER BY delay) AS sorted
    FROM delays GROUP BY ALL
)
SELECT arrival_hour, n AS event_count, early_count, over_ten_minutes, sorted[(n * 50 + 99) // 100] AS p50_ms,
       sorted[(n * 95 + 99) // 100] AS p95_ms, sorted[(n * 99 + 99) // 100] AS p99_ms, sorted[n] AS max_ms
FROM hours
