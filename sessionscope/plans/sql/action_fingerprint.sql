-- continues transcript_events.sql
-- Tool calls of assistant events: tool name ('' when missing) and 12 hex digits of SHA-256
-- over the first 300 characters of the input's JSON text.
SELECT line_id, CAST(pos AS INTEGER) AS pos, session_id,
       coalesce(tool_name, '') AS tool,
       substr(sha256(substr(coalesce(json_extract(b, '$.input')::VARCHAR, 'null'), 1, 300)), 1, 12) AS fingerprint
FROM blocks
WHERE event_type = 'assistant' AND block_type = 'tool_use'
