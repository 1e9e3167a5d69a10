-- continues transcript_events.sql
-- One tenant's sessions of the last 7 days before the snapshot, ranked by score, first 50.
, params AS (
    SELECT timezone('UTC', max(file_modified)) AS as_of,
           (SELECT org FROM transcript_lines GROUP BY org ORDER BY count(*) DESC, org LIMIT 1) AS top_org
    FROM transcript_lines
), wev AS (
    SELECT ev.* FROM ev, params WHERE ev.ts >= params.as_of - INTERVAL 7 DAY AND ev.org = params.top_org AND session_id IS NOT NULL
), wbl AS (
    SELECT b.*, row_number() OVER (PARTITION BY b.session_id ORDER BY b.ts ASC NULLS FIRST, b.line_id, b.pos) AS o
    FROM blocks b JOIN (SELECT DISTINCT line_id FROM wev) k USING (line_id)
), e AS (
    SELECT session_id, any_value(org) AS org, coalesce(sum(output_tokens) FILTER (WHERE event_type = 'assistant'), 0) AS output_tokens,
           min(ts) AS started_at
    FROM wev GROUP BY session_id
), pr AS (
    SELECT session_id, first(CASE WHEN arr IS NOT NULL
                THEN json_extract_string(list_filter(json_extract(arr, '$[*]'),
                         lambda x: json_extract_string(x, '$.type') = 'text' AND json_type(x, '$.text') = 'VARCHAR')[1], '$.text')
                ELSE content_str END ORDER BY ts ASC NULLS FIRST, line_id)
             FILTER (WHERE (CASE WHEN arr IS NOT NULL
                THEN json_extract_string(list_filter(json_extract(arr, '$[*]'),
                         lambda x: json_extract_string(x, '$.type') = 'text' AND json_type(x, '$.text') = 'VARCHAR')[1], '$.text')
                ELSE content_str END) IS NOT NULL) AS first_prompt
    FROM wev WHERE event_type = 'user' AND NOT is_meta GROUP BY session_id
), b AS (
    SELECT session_id,
           count(*) FILTER (WHERE event_type = 'assistant' AND block_type = 'tool_use') AS tool_calls,
           count(DISTINCT tool_name) FILTER (WHERE event_type = 'assistant' AND block_type = 'tool_use') AS tool_diversity,
           count(*) FILTER (WHERE event_type = 'user' AND block_type = 'tool_result' AND is_error) AS errors
    FROM wbl GROUP BY session_id
), a AS (
    SELECT session_id, o, coalesce(tool_name, '') || chr(0) || sha256(substr(input_text, 1, 300)) AS act
    FROM wbl WHERE event_type = 'assistant' AND block_type = 'tool_use'
), w AS (
    SELECT session_id, act AS x1, lead(act, 1) OVER q AS x2, lead(act, 2) OVER q AS x3, lead(act, 3) OVER q AS x4
    FROM a WINDOW q AS (PARTITION BY session_id ORDER BY o)
), l AS (
    SELECT session_id, count(*) FILTER (WHERE x4 IS NOT NULL AND ((x1 = x2 AND x1 = x3) OR (x1 = x2 AND x1 = x4)
                                                   OR (x1 = x3 AND x1 = x4) OR (x2 = x3 AND x2 = x4))) AS retry_loops
    FROM w GROUP BY session_id
), scored AS (
    SELECT e.session_id, e.org, e.started_at, e.output_tokens,
           coalesce(tool_calls, 0) AS tool_calls, coalesce(errors, 0) AS errors,
           coalesce(tool_diversity, 0) AS tool_diversity, coalesce(retry_loops, 0) AS retry_loops,
           3.0 * coalesce(errors, 0) + 5.0 * coalesce(retry_loops, 0) + 0.5 * (e.output_tokens / 1000.0)
             + 0.2 * coalesce(tool_calls, 0) + 0.3 * coalesce(tool_diversity, 0) AS score
    FROM e LEFT JOIN b USING (session_id) LEFT JOIN l USING (session_id) LEFT JOIN pr USING (session_id)
    WHERE NOT coalesce(regexp_matches(pr.first_prompt, '/review-agent-runs\b'), false)
)
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY score DESC, started_at, session_id))::INTEGER AS rank, session_id, score,
           tool_calls, errors, tool_diversity, retry_loops, output_tokens, started_at
    FROM scored) WHERE rank <= 50
