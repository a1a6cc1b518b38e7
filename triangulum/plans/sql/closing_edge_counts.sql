WITH p AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
  FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (
  SELECT v AS vertex, count(*) AS degree
  FROM (SELECT a AS v FROM p UNION ALL SELECT b FROM p WHERE a <> b) GROUP BY v),
e AS (SELECT a, b FROM p WHERE a < b),
o AS (
  SELECT CASE WHEN x.degree < y.degree OR (x.degree = y.degree AND e.a < e.b) THEN e.a ELSE e.b END AS src,
         CASE WHEN x.degree < y.degree OR (x.degree = y.degree AND e.a < e.b) THEN e.b ELSE e.a END AS dst
  FROM e JOIN deg x ON x.vertex = e.a JOIN deg y ON y.vertex = e.b),
wed AS (
  SELECT x.src AS apex, least(x.dst, y.dst) AS a, greatest(x.dst, y.dst) AS b
  FROM o x JOIN o y ON x.src = y.src AND x.dst < y.dst),
tri AS (SELECT w.apex, w.a, w.b FROM wed w JOIN e USING (a, b))
SELECT e.a, e.b, count(t.apex)::BIGINT AS triangles FROM e LEFT JOIN tri t USING (a, b) GROUP BY e.a, e.b
