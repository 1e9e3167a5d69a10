-- continues transcript_events.sql
-- Error class of each erroring tool result of a user event.
SELECT line_id, pos::INTEGER AS pos, session_id, error_class FROM errors
