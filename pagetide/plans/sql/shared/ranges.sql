-- The distinct requested ranges with their bounds; a bound is null if it is unreadable.
SELECT DISTINCT range_start, range_end,
       try_cast(regexp_extract(range_start, '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS first_time,
       try_cast(regexp_extract(range_end, '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_time
FROM report_requests
WHERE route = 'created_pages'
