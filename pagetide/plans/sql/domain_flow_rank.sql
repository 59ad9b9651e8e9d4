WITH RECURSIVE visits AS (
    SELECT domain, lag(domain) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS previous FROM $events
    WHERE user_id <> 0
), moves AS (
    SELECT previous AS src, domain AS dst, count(*) AS n FROM visits WHERE previous <> domain GROUP BY ALL
), nodes AS (
    SELECT domain, count(*) OVER () AS node_count,
           (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM moves WHERE dst = domain) AS moves_in,
           (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM moves WHERE src = domain) AS moves_out
    FROM (SELECT DISTINCT domain FROM visits)
), shares AS (
    SELECT a.domain AS src, b.domain AS dst, a.node_count,
           CASE WHEN a.moves_out = 0 THEN 1 / a.node_count ELSE coalesce(n, 0) / a.moves_out END AS share
    FROM nodes a CROSS JOIN nodes b LEFT JOIN moves ON moves.src = a.domain AND moves.dst = b.domain
), ranks(step, domain, score) AS (
    SELECT 0, domain, 1 / node_count FROM nodes
    UNION ALL
    SELECT step + 1, dst, 0.15::DOUBLE / node_count + 0.85::DOUBLE * sum(score * share)
    FROM ranks JOIN shares ON src = domain WHERE step < 20 GROUP BY step, dst, node_count
)
SELECT domain, moves_in, moves_out, score FROM nodes JOIN ranks USING (domain) WHERE step = 20
