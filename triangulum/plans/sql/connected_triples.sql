WITH k AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM k),
e AS (SELECT a, b FROM p WHERE a < b),
deg AS (SELECT v AS vertex, count(*) AS degree FROM (SELECT a AS v FROM p UNION ALL SELECT b FROM p WHERE a <> b) GROUP BY v),
d AS (SELECT deg.vertex, deg.degree, count(n.x) AS d FROM deg LEFT JOIN (SELECT a AS vertex, b AS x FROM e UNION ALL SELECT b, a FROM e) n USING (vertex) GROUP BY deg.vertex, deg.degree),
o AS (SELECT CASE WHEN x.degree < y.degree OR (x.degree = y.degree AND e.a < e.b) THEN e.a ELSE e.b END AS src
      FROM e JOIN deg x ON x.vertex = e.a JOIN deg y ON y.vertex = e.b),
kd AS (SELECT src, count(*) AS k FROM o GROUP BY src),
ki AS (SELECT a, count(*) AS k FROM e GROUP BY a),
tri AS (SELECT count(*) AS t FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b)
SELECT (SELECT coalesce(sum(d * (d - 1) / 2), 0) FROM d)::BIGINT AS triples, (3 * (SELECT t FROM tri))::BIGINT AS closed,
  ((SELECT coalesce(sum(d * (d - 1) / 2), 0) FROM d) - 3 * (SELECT t FROM tri))::BIGINT AS open,
  (SELECT coalesce(sum(k * (k - 1) / 2), 0) FROM kd)::BIGINT AS wedges_by_degree, (SELECT coalesce(sum(k * (k - 1) / 2), 0) FROM ki)::BIGINT AS wedges_by_id
