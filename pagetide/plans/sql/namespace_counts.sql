SELECT domain,
       coalesce(nullif(regexp_extract(page_title, '^(Talk|User|User_talk|Category|Template|File):', 1), ''),
           'Article') AS namespace,
       count(*) AS event_count, count(*) FILTER (user_is_bot) AS bot_count, count(DISTINCT page_id) AS distinct_pages
FROM $events
GROUP BY ALL
