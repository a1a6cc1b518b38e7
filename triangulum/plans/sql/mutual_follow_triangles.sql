WITH dp AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
, m AS (SELECT x.src AS a, x.dst AS b FROM dp x JOIN dp y ON y.src = x.dst AND y.dst = x.src WHERE x.src < x.dst)
SELECT (SELECT count(*) FROM m)::BIGINT AS edges, (SELECT count(*) FROM m x JOIN m y ON x.b = y.a JOIN m z ON z.a = x.a AND z.b = y.b)::BIGINT AS triangles
