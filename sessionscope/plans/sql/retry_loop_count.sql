-- continues transcript_events.sql
-- Windows of four consecutive tool calls in which one (tool, input) action occurs three times.
, a AS (
    SELECT session_id, o, coalesce(tool_name, '') || chr(0) || sha256(substr(input_text, 1, 300)) AS act
    FROM ordered WHERE event_type = 'assistant' AND block_type = 'tool_use'
), w AS (
    SELECT session_id, act AS x1, lead(act, 1) OVER q AS x2, lead(act, 2) OVER q AS x3, lead(act, 3) OVER q AS x4
    FROM a WINDOW q AS (PARTITION BY session_id ORDER BY o)
), per AS (
    SELECT session_id, count(*) AS actions,
           count(*) FILTER (WHERE x4 IS NOT NULL AND ((x1 = x2 AND x1 = x3) OR (x1 = x2 AND x1 = x4)
                                                      OR (x1 = x3 AND x1 = x4) OR (x2 = x3 AND x2 = x4))) AS retry_loops
    FROM w GROUP BY session_id
)
SELECT s.session_id, coalesce(per.actions, 0) AS actions, coalesce(per.retry_loops, 0) AS retry_loops
FROM (SELECT DISTINCT session_id FROM ev WHERE session_id IS NOT NULL) s LEFT JOIN per USING (session_id)
