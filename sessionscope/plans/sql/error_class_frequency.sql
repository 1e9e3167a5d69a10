-- continues transcript_events.sql
-- Per tenant, error classes ranked by hits, with the sessions that hit each.
, c AS (
    SELECT org, error_class, count(*) AS hits, count(DISTINCT session_id) AS sessions
    FROM errors WHERE error_class IS NOT NULL GROUP BY ALL
)
SELECT org, error_class, hits, sessions,
       (row_number() OVER (PARTITION BY org ORDER BY hits DESC, error_class COLLATE "C"))::INTEGER AS rank
FROM c
