-- continues transcript_events.sql
-- Per tenant and UTC day: events, sessions, tool calls, errors and output tokens.
, d AS (
    SELECT org, CAST(ts AS DATE) AS day, count(*) AS events, count(DISTINCT session_id) AS sessions,
           coalesce(sum(output_tokens) FILTER (WHERE event_type = 'assistant'), 0) AS output_tokens
    FROM ev WHERE ts IS NOT NULL GROUP BY ALL
), b AS (
    SELECT org, CAST(ts AS DATE) AS day,
           count(*) FILTER (WHERE event_type = 'assistant' AND block_type = 'tool_use') AS tool_calls,
           count(*) FILTER (WHERE event_type = 'user' AND block_type = 'tool_result' AND is_error) AS errors
    FROM blocks WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT d.org, d.day, d.events, d.sessions, coalesce(b.tool_calls, 0) AS tool_calls, coalesce(b.errors, 0) AS errors,
       d.output_tokens
FROM d LEFT JOIN b USING (org, day)
