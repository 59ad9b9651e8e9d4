SELECT user_id, arg_max(user_name, seq) AS user_name, count(*) AS page_count,
       count(*) FILTER (user_is_bot) AS bot_count,
       count(DISTINCT (domain, page_id)) AS distinct_pages, count(DISTINCT domain) AS domain_count,
       min(event_time) AS first_time, max(event_time) AS last_time,
       arg_max(page_id, seq) AS last_page_id, arg_max(page_title, seq) AS last_page_title
FROM $events
GROUP BY user_id
