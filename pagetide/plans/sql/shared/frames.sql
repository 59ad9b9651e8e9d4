-- The frames of each capture, worked out line by line.
WITH split AS (
    SELECT capture_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM feed_captures
), lines AS (
    SELECT capture_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), fields AS (
    SELECT *, count(*) FILTER (line = '') OVER (PARTITION BY capture_id ORDER BY line_no) AS run,
           split_part(line, ':', 1) AS name,
           regexp_replace(substr(line, length(split_part(line, ':', 1)) + 2), '^ ', '') AS value
    FROM lines
)
SELECT capture_id,
       CAST(row_number() OVER (PARTITION BY capture_id ORDER BY run) AS INTEGER) AS frame_no,
       coalesce(nullif(arg_max(value, line_no) FILTER (name = 'event'), ''), 'message') AS frame_type,
       string_agg(value, chr(10) ORDER BY line_no) FILTER (name = 'data') AS payload
FROM fields
WHERE line <> ''
GROUP BY capture_id, run
