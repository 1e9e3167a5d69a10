-- continues transcript_events.sql
-- First prompt of each session among non-meta user events that carry one.
, p AS (
    SELECT session_id, ts, line_id,
           CASE WHEN arr IS NOT NULL
                THEN json_extract_string(list_filter(json_extract(arr, '$[*]'),
                         lambda x: json_extract_string(x, '$.type') = 'text' AND json_type(x, '$.text') = 'VARCHAR')[1], '$.text')
                ELSE content_str END AS prompt
    FROM ev WHERE session_id IS NOT NULL AND event_type = 'user' AND NOT is_meta
)
SELECT s.session_id, first(p.prompt ORDER BY p.ts ASC NULLS FIRST, p.line_id) FILTER (WHERE p.prompt IS NOT NULL) AS first_prompt
FROM (SELECT DISTINCT session_id FROM ev WHERE session_id IS NOT NULL) s LEFT JOIN p USING (session_id)
GROUP BY s.session_id
