WITH creators AS (
    SELECT domain, user_id, count(*) OVER (PARTITION BY domain) AS users FROM $events WHERE user_id <> 0
    GROUP BY domain, user_id
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_users, a.users AS users_a, b.users AS users_b,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM creators a JOIN creators b ON a.user_id = b.user_id AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.users, b.users
