WITH pieces AS (
    SELECT CAST(event_time AS DATE) AS event_date, user_id,
           unnest(regexp_split_to_array(page_title, '[_: ]')) AS piece
    FROM $events
), counts AS (
    -- DuckDB lower-cases letter by letter; Unicode's rules also cover dotted I and final sigma.
    SELECT event_date, lower(regexp_replace(replace(piece, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL*)$', '\1ς\2')) AS word,
           count(DISTINCT user_id) AS user_count
    FROM pieces WHERE piece <> '' GROUP BY ALL
), compared AS (
    SELECT t.*, coalesce(y.user_count, 0) AS previous_count, t.user_count / (previous_count + 1) AS growth
    FROM counts t LEFT JOIN counts y ON y.word = t.word AND y.event_date = t.event_date - 1
    WHERE t.user_count >= 2
)
SELECT event_date,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY growth DESC, user_count DESC, word) AS INTEGER)
           AS position,
       word, user_count, previous_count, growth
FROM compared
QUALIFY position <= 20
