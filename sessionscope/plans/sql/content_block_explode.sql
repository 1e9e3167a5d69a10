-- continues transcript_events.sql
-- One row per object element of each event's content array, with the fields of its type.
SELECT line_id, CAST(pos AS INTEGER) AS pos, block_type,
       CASE WHEN block_type = 'text' THEN text END AS text,
       CASE WHEN block_type = 'thinking' THEN thinking END AS thinking,
       CASE WHEN block_type = 'tool_use' THEN tool_name END AS tool_name,
       json_extract(b, '$.input')::VARCHAR AS input_json,
       is_error,
       CASE WHEN json_type(b, '$.content') = 'VARCHAR' THEN json_extract_string(b, '$.content') END AS result_text
FROM blocks
