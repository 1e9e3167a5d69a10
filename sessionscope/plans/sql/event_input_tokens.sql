-- continues transcript_events.sql
-- Input tokens (fresh + cache creation + cache read) and output tokens per assistant event.
SELECT line_id, session_id, input_tokens, output_tokens FROM ev WHERE event_type = 'assistant'
