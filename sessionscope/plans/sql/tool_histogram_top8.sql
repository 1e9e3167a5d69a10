-- continues transcript_events.sql
-- Eight most used tools per session with counts; a tool use without a string name counts as '?'.
, c AS (
    SELECT session_id, coalesce(tool_name, '?') AS name, count(*) AS n, min(o) AS first_use
    FROM ordered WHERE event_type = 'assistant' AND block_type = 'tool_use'
    GROUP BY session_id, coalesce(tool_name, '?')
)
SELECT session_id, list({'name': name, 'count': n} ORDER BY n DESC, first_use)[1:8] AS tools FROM c GROUP BY session_id
