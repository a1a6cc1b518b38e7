SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL
UNION ALL
SELECT dst, src FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL
