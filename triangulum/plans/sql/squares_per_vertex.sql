WITH near AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
     sides AS (SELECT a AS x, b AS y FROM near WHERE a < b UNION ALL SELECT b, a FROM near WHERE a < b),
     opposite AS (SELECT p.x, count(*) AS n FROM sides p JOIN sides q ON p.y = q.x AND p.x <> q.y GROUP BY p.x, q.y),
     counted AS (SELECT x, sum(n * (n - 1) // 2) AS squares FROM opposite GROUP BY x)
SELECT v.x AS vertex, CAST(coalesce(squares, 0) AS BIGINT) AS squares
FROM (SELECT a AS x FROM near UNION SELECT b FROM near) v LEFT JOIN counted c ON c.x = v.x
