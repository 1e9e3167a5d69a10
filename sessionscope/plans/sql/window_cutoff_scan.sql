-- continues transcript_events.sql
-- Events at or after the snapshot time minus 7 days.
SELECT line_id, session_id, ts FROM ev
WHERE ts >= (SELECT timezone('UTC', max(file_modified)) FROM transcript_lines) - INTERVAL 7 DAY
