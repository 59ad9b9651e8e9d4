WITH calls AS (SELECT DISTINCT *, requested_at AT TIME ZONE 'UTC' AS asked_at FROM report_requests),
questions AS (
    SELECT CAST(asked_at AS DATE) AS request_date, route,
           CASE WHEN route IN ('domain_statistics', 'pages_statistics', 'top_users') THEN to_json(hour(asked_at))
                WHEN route = 'domains' THEN to_json('all')
                WHEN route = 'pages_by_user' THEN to_json(user_id)
                WHEN route = 'article_count' THEN to_json(domain)
                WHEN route = 'page_by_id' AND page_id IS NOT NULL THEN json_array(page_id, domain)
                WHEN route = 'created_pages' AND first_time IS NOT NULL AND last_time IS NOT NULL
                    THEN json_array(range_start, range_end) END AS question
    FROM calls LEFT JOIN $ranges USING (range_start, range_end)
)
SELECT request_date, route, count(*) AS call_count, count(*) - count(question) AS error_count,
       count(DISTINCT question) AS question_count,
       (count(question) - question_count) / nullif(count(question), 0) AS repeat_share
FROM questions
GROUP BY request_date, route
