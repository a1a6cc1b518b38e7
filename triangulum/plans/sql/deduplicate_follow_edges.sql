SELECT src, dst, min(followed_at) AS followed_at, min(loaded_at) AS loaded_at, count(*)::BIGINT AS rows
FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY src, dst
