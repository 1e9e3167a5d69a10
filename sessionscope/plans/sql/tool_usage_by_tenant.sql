-- continues transcript_events.sql
-- Per tenant and tool: calls, distinct sessions and distinct developers.
SELECT org, coalesce(tool_name, '?') AS tool, count(*) AS calls, count(DISTINCT session_id) AS sessions,
       count(DISTINCT dev) AS devs
FROM blocks WHERE event_type = 'assistant' AND block_type = 'tool_use' GROUP BY ALL
