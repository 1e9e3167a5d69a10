-- continues transcript_turns.sql
-- Shrink: from six turns on keep the first and last max(1, floor(0.15 n)) turns.
, counted AS (
    SELECT session_id, turn_index, count(*) OVER (PARTITION BY session_id) AS n FROM heads
),
kept AS (
    SELECT session_id, turn_index, n, greatest(1, CAST(floor(0.15 * n) AS BIGINT)) AS h FROM counted
)
SELECT session_id, turn_index AS old_index,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY turn_index) - 1 AS INTEGER) AS new_index
FROM kept
WHERE n < 6 OR turn_index < h OR turn_index >= n - h
