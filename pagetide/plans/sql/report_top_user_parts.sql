WITH in_range AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY seq) - 1) // 1000 + 1 AS part
    FROM $events
    WHERE event_time BETWEEN TIMESTAMP '2024-01-30 05:00:00' AND TIMESTAMP '2024-01-30 11:00:00'
), leaders AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS position, user_id,
           arg_max(user_name, seq) AS user_name, count(*) AS page_count
    FROM in_range
    GROUP BY user_id
    QUALIFY position <= 20
)
SELECT position, user_id, leaders.user_name, TIMESTAMP '2024-01-30 05:00:00' AS time_start,
       TIMESTAMP '2024-01-30 11:00:00' AS time_end, part, list(page_title ORDER BY seq) AS page_titles, page_count
FROM leaders JOIN in_range USING (user_id)
GROUP BY ALL
