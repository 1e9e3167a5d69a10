-- continues transcript_events.sql
-- Per-session activity metrics: counts at event grain and block grain, joined on the session.
, e AS (
    SELECT session_id, count(*) AS events,
           coalesce(max(input_tokens) FILTER (WHERE event_type = 'assistant'), 0) AS peak_input_tokens,
           coalesce(sum(output_tokens) FILTER (WHERE event_type = 'assistant'), 0) AS output_tokens,
           min(ts) AS started_at, max(ts) AS ended_at
    FROM ev WHERE session_id IS NOT NULL GROUP BY session_id
), b AS (
    SELECT session_id,
           count(*) FILTER (WHERE event_type = 'assistant' AND block_type = 'tool_use') AS tool_calls,
           count(DISTINCT tool_name) FILTER (WHERE event_type = 'assistant' AND block_type = 'tool_use') AS tool_diversity,
           count(*) FILTER (WHERE event_type = 'user' AND block_type = 'tool_result' AND is_error) AS errors
    FROM blocks WHERE session_id IS NOT NULL GROUP BY session_id
), c AS (
    SELECT session_id, list(error_class ORDER BY ts ASC NULLS FIRST, line_id, pos) AS classes
    FROM errors WHERE session_id IS NOT NULL AND error_class IS NOT NULL GROUP BY session_id
)
SELECT e.session_id, e.events, coalesce(b.tool_calls, 0) AS tool_calls, coalesce(b.tool_diversity, 0) AS tool_diversity,
       coalesce(b.errors, 0) AS errors, coalesce(c.classes[1:5], []::VARCHAR[]) AS error_classes,
       e.peak_input_tokens, e.output_tokens, e.peak_input_tokens + e.output_tokens AS total_tokens,
       e.started_at, e.ended_at
FROM e LEFT JOIN b USING (session_id) LEFT JOIN c USING (session_id)
