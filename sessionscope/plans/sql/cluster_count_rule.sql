-- Number of summaries, the cluster count and whether clustering runs.
SELECT n, greatest(3, least(15, n // 5))::INTEGER AS k, n >= 6 AS enabled
FROM (SELECT count(DISTINCT session_id) AS n FROM summary_vectors)
