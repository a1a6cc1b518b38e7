WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst),
w AS (SELECT DISTINCT apex, least(a, b) AS a, greatest(a, b) AS b FROM saved_wedges WHERE apex <> a AND apex <> b AND a <> b)
SELECT e.a, e.b, count(w.apex)::BIGINT AS triangles FROM e LEFT JOIN w ON w.a = e.a AND w.b = e.b GROUP BY e.a, e.b
