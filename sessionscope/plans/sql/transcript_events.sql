-- Events and content blocks of the transcript lake, the rules every transcript query shares.
-- A line is an event when it is a JSON object; typed fields only count with their JSON type.
-- Query files continue this WITH clause: they begin with a comma or with SELECT.
WITH guarded AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM transcript_lines
),
ev AS (
    SELECT line_id, org, dev, proj, file_name, file_modified, line,
           CASE WHEN json_type(j, '$.sessionId') = 'VARCHAR' THEN json_extract_string(j, '$.sessionId') END AS session_id,
           json_extract_string(j, '$.type') AS event_type,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(j, '$.timestamp'), 'T.*([Zz]|[+-]\d{2}(:?\d{2})?)$')
                THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) END AS ts,
           coalesce(json_type(j, '$.isMeta') = 'BOOLEAN' AND json_extract_string(j, '$.isMeta') = 'true', false) AS is_meta,
           json_extract_string(j, '$.message.stop_reason') AS stop_reason,
           CASE WHEN json_type(j, '$.cwd') = 'VARCHAR' THEN json_extract_string(j, '$.cwd') END AS cwd,
           coalesce(TRY_CAST(json_extract(j, '$.message.usage.input_tokens') AS BIGINT), 0)
             + coalesce(TRY_CAST(json_extract(j, '$.message.usage.cache_creation_input_tokens') AS BIGINT), 0)
             + coalesce(TRY_CAST(json_extract(j, '$.message.usage.cache_read_input_tokens') AS BIGINT), 0) AS input_tokens,
           coalesce(TRY_CAST(json_extract(j, '$.message.usage.output_tokens') AS BIGINT), 0) AS output_tokens,
           CASE WHEN json_type(j, '$.message.content') = 'VARCHAR'
                THEN json_extract_string(j, '$.message.content') END AS content_str,
           CASE WHEN json_type(j, '$.message.content') = 'ARRAY' THEN json_extract(j, '$.message.content')
                WHEN json_type(j, '$.message.content') = 'VARCHAR'
                     AND json_valid(json_extract_string(j, '$.message.content'))
                     AND json_type(json_extract_string(j, '$.message.content')) = 'ARRAY'
                THEN json_extract_string(j, '$.message.content')::JSON END AS arr
    FROM guarded
    WHERE json_type(j) = 'OBJECT'
),
bl0 AS (
    SELECT ev.*, unnest(range(json_array_length(arr)::BIGINT)) AS pos
    FROM ev WHERE arr IS NOT NULL
),
bl AS (
    SELECT bl0.*, json_extract(arr, '$[' || pos || ']') AS b
    FROM bl0
),
blocks AS (
    SELECT line_id, org, dev, proj, session_id, event_type, ts, pos, b,
           json_extract_string(b, '$.type') AS block_type,
           CASE WHEN json_type(b, '$.text') = 'VARCHAR' THEN json_extract_string(b, '$.text') END AS text,
           CASE WHEN json_type(b, '$.thinking') = 'VARCHAR' THEN json_extract_string(b, '$.thinking') END AS thinking,
           coalesce(json_extract(b, '$.input')::VARCHAR, 'null') AS input_text,
           CASE WHEN json_type(b, '$.name') = 'VARCHAR' THEN json_extract_string(b, '$.name') END AS tool_name,
           coalesce(json_type(b, '$.is_error') = 'BOOLEAN' AND json_extract_string(b, '$.is_error') = 'true', false) AS is_error,
           CASE WHEN json_type(b, '$.content') = 'VARCHAR' THEN json_extract_string(b, '$.content')
                WHEN json_type(b, '$.content') = 'ARRAY'
                THEN json_extract_string(list_filter(json_extract(b, '$.content[*]'),
                                                     lambda x: json_type(x, '$.text') = 'VARCHAR')[1], '$.text') END AS payload
    FROM bl
    WHERE json_type(b) = 'OBJECT'
),
ordered AS (
    SELECT blocks.*, row_number() OVER (PARTITION BY session_id ORDER BY ts ASC NULLS FIRST, line_id, pos) AS o
    FROM blocks WHERE session_id IS NOT NULL
),
errors AS (
    SELECT line_id, pos, session_id, org, ts,
           CASE WHEN payload IS NULL OR payload = '' THEN NULL
                ELSE substr(regexp_extract(payload, '^[^\n\r\x0b\x0c\x1c-\x1e\x{85}\x{2028}\x{2029}]*'), 1, 80) END AS error_class
    FROM blocks
    WHERE event_type = 'user' AND block_type = 'tool_result' AND is_error
)
