WITH events AS $events, calls AS (
    SELECT DISTINCT request_id, requested_at AT TIME ZONE 'UTC' AS asked_at, route, user_id, domain, page_id
    FROM report_requests
), users AS (
    SELECT user_id, seq, broker_time, page_id, page_title, event_time FROM events
    UNION ALL
    SELECT user_id, NULL, TIMESTAMP '-infinity', page_id, page_title, event_time AT TIME ZONE 'UTC' FROM stored_users
), pages AS (
    SELECT domain, page_id, seq, broker_time, page_title FROM events
    UNION ALL
    SELECT domain, page_id, NULL, TIMESTAMP '-infinity', page_title FROM stored_pages
), domains AS (
    SELECT domain, min(broker_time) AS since FROM events GROUP BY domain
    UNION ALL
    SELECT domain, TIMESTAMP '-infinity' FROM stored_domains
), answers AS (
    SELECT request_id, route, 'ok' AS status,
           coalesce((SELECT list(DISTINCT d.domain ORDER BY d.domain) FROM domains d WHERE since <= asked_at), [])
               AS domains
    FROM calls
    WHERE route = 'domains'
    UNION ALL BY NAME
    SELECT request_id, route, CASE WHEN c.domain IS NULL THEN 'error' ELSE 'ok' END AS status,
           CASE WHEN c.domain IS NOT NULL THEN count(DISTINCT p.page_id) END AS article_count
    FROM calls c LEFT JOIN pages p ON p.domain = c.domain AND p.broker_time <= asked_at
    WHERE route = 'article_count'
    GROUP BY request_id, route, c.domain
    UNION ALL BY NAME
    SELECT request_id, route,
           CASE WHEN c.user_id IS NULL THEN 'error' WHEN u.user_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
           u.page_id, u.page_title, u.event_time
    FROM calls c LEFT JOIN users u ON u.user_id = c.user_id AND u.broker_time <= asked_at
    WHERE route = 'pages_by_user'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC NULLS LAST) = 1
    UNION ALL BY NAME
    SELECT request_id, route,
           CASE WHEN c.page_id IS NULL THEN 'error' WHEN p.page_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
           p.domain, p.page_id, p.page_title
    FROM calls c
    LEFT JOIN pages p ON p.page_id = c.page_id AND p.broker_time <= asked_at AND p.domain = coalesce(c.domain, p.domain)
    WHERE route = 'page_by_id'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY p.domain, seq DESC NULLS LAST) = 1
)
SELECT request_id, route, status, domains, article_count, domain, page_id, page_title, event_time FROM answers
