SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS position,
       user_id, arg_max(user_name, seq) AS user_name, list(page_title ORDER BY seq) AS page_titles,
       count(*) AS page_count
FROM (FROM $raw_records WHERE COLUMNS(*) IS NOT NULL)
WHERE event_time BETWEEN TIMESTAMP '2024-01-30 05:00:00' AND TIMESTAMP '2024-01-30 11:00:00'
GROUP BY user_id
QUALIFY position <= 20
