-- continues transcript_events.sql
-- Three most used named tools per session, ties by first use.
, c AS (
    SELECT session_id, tool_name, count(*) AS n, min(o) AS first_use
    FROM ordered WHERE event_type = 'assistant' AND block_type = 'tool_use' AND tool_name IS NOT NULL
    GROUP BY session_id, tool_name
)
SELECT session_id, list(tool_name ORDER BY n DESC, first_use)[1:3] AS top_tools FROM c GROUP BY session_id
