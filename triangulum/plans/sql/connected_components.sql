WITH RECURSIVE p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT a AS vertex FROM p UNION SELECT b FROM p),
nb AS (SELECT a AS x, b AS y FROM p WHERE a < b UNION ALL SELECT b, a FROM p WHERE a < b),
r(vertex, x) AS (SELECT vertex, vertex FROM v UNION SELECT r.vertex, nb.y FROM r JOIN nb ON nb.x = r.x),
cc AS (SELECT vertex, min(x) AS component FROM r GROUP BY vertex)
SELECT * FROM cc
