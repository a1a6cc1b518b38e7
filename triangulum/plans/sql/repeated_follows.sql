SELECT src, dst, count(*)::BIGINT AS rows, min(followed_at) AS first_followed_at, max(followed_at) AS last_followed_at, count(DISTINCT followed_at)::BIGINT AS distinct_times
FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst HAVING count(*) >= 2
