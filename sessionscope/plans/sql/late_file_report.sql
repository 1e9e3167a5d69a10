-- continues transcript_events.sql
-- Files that landed more than a day after their last event.
, f AS (
    SELECT org, dev, proj, file_name, max(ts) AS last_event, timezone('UTC', max(file_modified)) AS landed
    FROM ev GROUP BY ALL
)
SELECT org, dev, proj, file_name, last_event, landed, (epoch_us(landed) - epoch_us(last_event)) / 3.6e9 AS lag_hours
FROM f WHERE last_event IS NOT NULL AND (epoch_us(landed) - epoch_us(last_event)) / 3.6e9 > 24
