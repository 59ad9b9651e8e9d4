WITH matches AS (
    SELECT r.request_id, r.page_id, e.seq, e.domain, e.page_title,
           coalesce(e.broker_time <= r.requested_at AT TIME ZONE 'UTC', false) AS known
    FROM report_requests r
    LEFT JOIN $events e ON e.page_id = r.page_id AND (r.domain IS NULL OR r.domain = e.domain)
    WHERE r.route = 'page_by_id' AND r.page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY known DESC, e.domain, e.seq DESC) = 1
)
SELECT request_id, page_id,
       CASE WHEN known THEN 'found' WHEN seq IS NOT NULL THEN 'not_yet' ELSE 'unknown' END AS status,
       CASE WHEN known THEN domain END AS domain, CASE WHEN known THEN page_title END AS page_title
FROM matches
