-- Open labelled issues plus issues closed in the 30 days before the snapshot.
SELECT number, title, state, closedAt FROM issue_snapshot
WHERE (state = 'open' AND list_contains(labels, 'improvement-by-agent'))
   OR (state = 'closed' AND TRY_CAST(closedAt AS TIMESTAMPTZ) >= (SELECT max(snapshot_at) FROM issue_snapshot) - INTERVAL 30 DAY)
