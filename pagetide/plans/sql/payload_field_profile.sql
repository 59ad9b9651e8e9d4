WITH records AS (
    SELECT seq, CAST(broker_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
           CASE WHEN json_valid(text) THEN text END AS j
    FROM (SELECT *, try(decode(payload)) AS text FROM raw_topic)
), objects AS (
    SELECT seq, arrival_date, prefix, json_extract(j, pointer) AS object
    FROM records, (VALUES ('', ''), ('meta.', '/meta'), ('performer.', '/performer')) AS places(prefix, pointer)
    WHERE json_type(object) = 'OBJECT'
)
SELECT arrival_date, prefix || m.key AS field_path,
       CASE WHEN m.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(m.type)
            WHEN m.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       field_path IN ('meta', 'meta.dt', 'meta.domain', 'performer', 'performer.user_text', 'performer.user_id',
                      'performer.user_is_bot', 'page_id', 'page_title') AS declared,
       count(DISTINCT seq) AS record_count
FROM objects, json_each(object) m
GROUP BY 1, 2, 3
