-- continues transcript_events.sql
-- Weighted score of every session: errors, retry loops, output tokens, tool calls, diversity.
, e AS (
    SELECT session_id, coalesce(sum(output_tokens) FILTER (WHERE event_type = 'assistant'), 0) AS output_tokens
    FROM ev WHERE session_id IS NOT NULL GROUP BY session_id
), b AS (
    SELECT session_id,
           count(*) FILTER (WHERE event_type = 'assistant' AND block_type = 'tool_use') AS tool_calls,
           count(DISTINCT tool_name) FILTER (WHERE event_type = 'assistant' AND block_type = 'tool_use') AS tool_diversity,
           count(*) FILTER (WHERE event_type = 'user' AND block_type = 'tool_result' AND is_error) AS errors
    FROM blocks WHERE session_id IS NOT NULL GROUP BY session_id
), a AS (
    SELECT session_id, o, coalesce(tool_name, '') || chr(0) || sha256(substr(input_text, 1, 300)) AS act
    FROM ordered WHERE event_type = 'assistant' AND block_type = 'tool_use'
), w AS (
    SELECT session_id, act AS x1, lead(act, 1) OVER q AS x2, lead(act, 2) OVER q AS x3, lead(act, 3) OVER q AS x4
    FROM a WINDOW q AS (PARTITION BY session_id ORDER BY o)
), l AS (
    SELECT session_id, count(*) FILTER (WHERE x4 IS NOT NULL AND ((x1 = x2 AND x1 = x3) OR (x1 = x2 AND x1 = x4)
                                                   OR (x1 = x3 AND x1 = x4) OR (x2 = x3 AND x2 = x4))) AS retry_loops
    FROM w GROUP BY session_id
)
SELECT e.session_id,
       3.0 * coalesce(errors, 0) + 5.0 * coalesce(retry_loops, 0) + 0.5 * (output_tokens / 1000.0)
         + 0.2 * coalesce(tool_calls, 0) + 0.3 * coalesce(tool_diversity, 0) AS score
FROM e LEFT JOIN b USING (session_id) LEFT JOIN l USING (session_id)
