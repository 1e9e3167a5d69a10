-- continues transcript_events.sql
-- Per tenant, sessions per outcome label and their share.
, e AS (
    SELECT session_id, org, event_type, is_meta, stop_reason,
           event_type = 'user' AND coalesce(list_bool_or(list_transform(json_extract(arr, '$[*]'),
               lambda x: json_extract_string(x, '$.type') = 'tool_result'
                         AND ((json_type(x, '$.is_error') = 'BOOLEAN' AND json_extract_string(x, '$.is_error') = 'true')
                              OR (json_type(x, '$.is_error') = 'VARCHAR' AND json_extract_string(x, '$.is_error') <> '')))), false) AS erroring,
           row_number() OVER (PARTITION BY session_id ORDER BY ts DESC NULLS LAST, line_id DESC) AS r
    FROM ev WHERE session_id IS NOT NULL
), s AS (
    SELECT session_id, min(org) AS org, count(*) FILTER (WHERE r <= 3 AND erroring) AS tail_errors,
           any_value(event_type) FILTER (WHERE r = 1) AS last_type, any_value(is_meta) FILTER (WHERE r = 1) AS last_meta,
           any_value(stop_reason) FILTER (WHERE r = 1) AS last_stop
    FROM e GROUP BY session_id
), o AS (
    SELECT org, CASE WHEN tail_errors >= 2 THEN 'errored_out'
                     WHEN last_type = 'user' AND NOT last_meta THEN 'user_terminated'
                     WHEN last_type = 'assistant' AND last_stop = 'end_turn' THEN 'task_completed'
                     ELSE 'task_abandoned' END AS outcome
    FROM s
)
SELECT org, outcome, count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY org) AS share
FROM o GROUP BY org, outcome
