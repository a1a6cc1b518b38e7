WITH dp AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT count(*)::BIGINT AS transitive FROM dp x JOIN dp y ON y.src = x.dst AND y.dst <> x.src JOIN dp z ON z.src = x.src AND z.dst = y.dst
