WITH dp AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT (count(*) / 3)::BIGINT AS cycles FROM dp x JOIN dp y ON y.src = x.dst JOIN dp z ON z.src = y.dst AND z.dst = x.src
