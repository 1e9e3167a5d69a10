-- continues transcript_events.sql
-- Position of each event in its session, nulls first, and seconds since the previous event.
SELECT line_id, session_id,
       row_number() OVER q::INTEGER AS seq,
       (epoch_us(ts) - epoch_us(lag(ts) OVER q)) / 1e6 AS prev_gap_s
FROM ev WHERE session_id IS NOT NULL
WINDOW q AS (PARTITION BY session_id ORDER BY ts ASC NULLS FIRST, line_id)
