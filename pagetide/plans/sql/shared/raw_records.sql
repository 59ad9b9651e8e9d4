-- Every record of the raw topic with its flat fields.
WITH records AS (SELECT seq, partition_no, offset_no, try(decode(payload)) AS text FROM raw_topic)
SELECT * FROM $raw_fields
