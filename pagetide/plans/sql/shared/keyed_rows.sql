-- The rows of the five keyed tables after the enclosing query's "valid" events.
WITH timeline AS (FROM valid QUALIFY row_number() OVER (PARTITION BY domain, event_time ORDER BY seq DESC) = 1),
written AS (
    SELECT 'domain' AS table_name, domain, event_time, page_id, user_is_bot FROM timeline
    UNION ALL BY NAME
    SELECT 'hour' AS table_name, domain, event_time, page_id, user_is_bot FROM timeline
    UNION ALL BY NAME
    SELECT 'users' AS table_name, user_id, user_name, event_time, page_id, page_title
    FROM valid QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
    UNION ALL BY NAME
    SELECT 'page_by_id' AS table_name, domain, page_id, page_title
    FROM valid QUALIFY row_number() OVER (PARTITION BY domain, page_id ORDER BY seq DESC) = 1
    UNION ALL BY NAME
    SELECT DISTINCT 'domains' AS table_name, domain FROM valid
)
SELECT table_name, domain, event_time, user_id, user_name, user_is_bot, page_id, page_title FROM written
