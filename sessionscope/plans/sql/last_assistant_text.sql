-- continues transcript_events.sql
-- Last text block an assistant wrote in each session, '' when none.
SELECT s.session_id,
       coalesce(last(o.text ORDER BY o.o) FILTER (WHERE o.event_type = 'assistant' AND o.block_type = 'text' AND o.text IS NOT NULL), '') AS last_text
FROM (SELECT DISTINCT session_id FROM ev WHERE session_id IS NOT NULL) s LEFT JOIN ordered o USING (session_id)
GROUP BY s.session_id
