-- continues transcript_events.sql
-- Turns and their items, the rules every turn query shares. Non-string values are shown as
-- JSON text with a space after each ',' and ':' outside strings. Turns: a non-meta user event opens one unless its content array has no text block; the
-- turn runs until the next opening. Tool results before the first text block of a user
-- event belong to the turn in progress; assistant events add thinking, text and tool uses.
, tev AS (
    SELECT session_id, line_id, ts, event_type, is_meta, arr, content_str,
           CASE WHEN arr IS NULL THEN 0
                ELSE coalesce(list_position(list_transform(json_extract(arr, '$[*]'),
                         lambda x: coalesce(json_extract_string(x, '$.type') = 'text', false)), true), 0) END AS first_text_at
    FROM ev WHERE session_id IS NOT NULL
),
starts AS (
    SELECT *, event_type = 'user' AND NOT is_meta AND (arr IS NULL OR first_text_at > 0) AS opens
    FROM tev
),
numbered AS (
    SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (
               PARTITION BY session_id ORDER BY ts ASC NULLS FIRST, line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS turn_no
    FROM starts
),
heads AS (
    SELECT session_id, CAST(turn_no - 1 AS INTEGER) AS turn_index,
           substr(CASE WHEN arr IS NOT NULL
                       THEN coalesce(CASE WHEN json_type(list_filter(json_extract(arr, '$[*]'),
                                              lambda x: json_extract_string(x, '$.type') = 'text')[1], '$.text') = 'VARCHAR'
                                          THEN json_extract_string(list_filter(json_extract(arr, '$[*]'),
                                              lambda x: json_extract_string(x, '$.type') = 'text')[1], '$.text') END, '')
                       ELSE coalesce(CASE WHEN json_valid(content_str) AND json_type(content_str::JSON) = 'VARCHAR'
                                          THEN json_extract_string(content_str::JSON, '$') ELSE content_str END, '') END,
                  1, 1000) AS user_text
    FROM numbered WHERE opens
),
items AS (
    SELECT n.session_id, n.ts, n.line_id, b.pos, b.block_type, b.text, b.thinking,
           CASE WHEN n.event_type = 'user' AND NOT n.is_meta AND b.block_type = 'tool_result'
                     AND (n.first_text_at = 0 OR b.pos < n.first_text_at - 1) THEN 'result'
                WHEN n.event_type = 'assistant' AND b.block_type = 'thinking' AND b.thinking <> '' THEN 'thinking'
                WHEN n.event_type = 'assistant' AND b.block_type = 'text' AND b.text <> '' THEN 'text'
                WHEN n.event_type = 'assistant' AND b.block_type = 'tool_use' THEN 'tool_use' END AS kind,
           CASE WHEN n.event_type = 'user' AND NOT n.is_meta AND b.block_type = 'tool_result'
                     AND (n.first_text_at = 0 OR b.pos < n.first_text_at - 1)
                THEN n.turn_no - CASE WHEN n.opens THEN 1 ELSE 0 END ELSE n.turn_no END - 1 AS turn_index,
           coalesce((json_type(b.b, '$.is_error') = 'BOOLEAN' AND json_extract_string(b.b, '$.is_error') = 'true')
             OR (json_type(b.b, '$.is_error') = 'VARCHAR' AND json_extract_string(b.b, '$.is_error') <> ''), false) AS truthy_error,
           b.tool_name,
           CASE WHEN json_type(b.b, '$.input') IS NULL OR json_type(b.b, '$.input') = 'NULL' THEN ''
                WHEN json_type(b.b, '$.input') = 'VARCHAR' THEN json_extract_string(b.b, '$.input')
                ELSE array_to_string(list_transform(
                         regexp_extract_all(json_extract(b.b, '$.input')::VARCHAR, '"(?:[^"\\]|\\.)*"|[^"]+'),
                         lambda t: CASE WHEN t[1] = '"' THEN t ELSE replace(replace(t, ',', ', '), ':', ': ') END), '')
                END AS input_display,
           CASE WHEN json_type(b.b, '$.content') IS NULL OR json_type(b.b, '$.content') = 'NULL' THEN ''
                WHEN json_type(b.b, '$.content') = 'VARCHAR' THEN json_extract_string(b.b, '$.content')
                ELSE array_to_string(list_transform(
                         regexp_extract_all(json_extract(b.b, '$.content')::VARCHAR, '"(?:[^"\\]|\\.)*"|[^"]+'),
                         lambda t: CASE WHEN t[1] = '"' THEN t ELSE replace(replace(t, ',', ', '), ':', ': ') END), '')
                END AS content_display
    FROM numbered n JOIN blocks b ON b.line_id = n.line_id
)
