SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, user_id) AS INTEGER) AS position,
       user_id, arg_max(user_name, seq) AS user_name, count(*) AS page_count,
       count(*) / sum(count(*)) OVER (PARTITION BY domain) AS page_share
FROM $events
GROUP BY domain, user_id
QUALIFY position <= 20
