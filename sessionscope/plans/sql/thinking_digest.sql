-- continues transcript_events.sql
-- First and last non-empty thinking of each session, 200 characters each, or <none>.
, t AS (
    SELECT session_id,
           first(thinking ORDER BY o) FILTER (WHERE event_type = 'assistant' AND block_type = 'thinking' AND thinking <> '') AS f,
           last(thinking ORDER BY o) FILTER (WHERE event_type = 'assistant' AND block_type = 'thinking' AND thinking <> '') AS l
    FROM ordered GROUP BY session_id
)
SELECT s.session_id, CASE WHEN t.f IS NULL THEN '<none>' ELSE substr(t.f, 1, 200) || ' ... ' || substr(t.l, 1, 200) END AS digest
FROM (SELECT DISTINCT session_id FROM ev WHERE session_id IS NOT NULL) s LEFT JOIN t USING (session_id)
