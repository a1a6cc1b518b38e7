WITH p AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
  FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
e AS (SELECT a, b FROM p WHERE a < b),
v AS (SELECT a AS vertex FROM p UNION SELECT b FROM p),
d AS (SELECT v.vertex, count(n.x) AS d FROM v LEFT JOIN (SELECT a AS vertex, b AS x FROM e UNION ALL SELECT b, a FROM e) n USING (vertex) GROUP BY v.vertex),
tri AS (SELECT x.a, x.b, y.b AS c FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
tv AS (SELECT v.vertex, count(t.x) AS t FROM v LEFT JOIN (SELECT a AS x FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) t ON t.x = v.vertex GROUP BY v.vertex),
lc AS (SELECT vertex, d.d AS degree, tv.t AS triangles, CASE WHEN d.d >= 2 THEN 2.0 * tv.t / (d.d * (d.d - 1)) END AS coefficient FROM d JOIN tv USING (vertex))
SELECT count(*)::BIGINT AS vertices, coalesce(sum(coefficient), 0) / count(*) AS average, avg(coefficient) AS average_defined FROM lc
