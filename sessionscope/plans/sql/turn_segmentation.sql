-- continues transcript_turns.sql
-- Per turn: the user text and counts of its parts, with the assistant text.
, parts AS (
    SELECT session_id, turn_index,
           count(*) FILTER (WHERE kind = 'thinking') AS thinking_count,
           count(*) FILTER (WHERE kind = 'tool_use') AS tool_uses,
           count(*) FILTER (WHERE kind = 'result') AS tool_results,
           count(*) FILTER (WHERE kind = 'result' AND coalesce(truthy_error, false)) AS errors,
           string_agg(CASE WHEN kind = 'text' THEN nullif(regexp_replace(text,
               '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') END,
               chr(10) ORDER BY ts ASC NULLS FIRST, line_id, pos) AS joined
    FROM items WHERE kind IS NOT NULL AND turn_index >= 0
    GROUP BY session_id, turn_index
)
SELECT h.session_id, h.turn_index, h.user_text,
       CAST(coalesce(p.thinking_count, 0) AS INTEGER) AS thinking_count,
       substr(regexp_replace(coalesce(p.joined, ''),
           '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), 1, 1500) AS assistant_text,
       CAST(coalesce(p.tool_uses, 0) AS INTEGER) AS tool_uses,
       CAST(coalesce(p.tool_results, 0) AS INTEGER) AS tool_results,
       CAST(coalesce(p.errors, 0) AS INTEGER) AS errors
FROM heads h LEFT JOIN parts p USING (session_id, turn_index)
