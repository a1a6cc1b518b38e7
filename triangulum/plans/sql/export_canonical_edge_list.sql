SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst, concat(least(src, dst), ' ', greatest(src, dst)) AS line
FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
