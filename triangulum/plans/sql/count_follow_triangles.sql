WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT count(*)::BIGINT AS triangles FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b
