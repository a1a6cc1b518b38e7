WITH p AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
  FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
sym AS (SELECT a AS src, b AS dst FROM p UNION ALL SELECT b, a FROM p WHERE a <> b),
deg AS (SELECT src AS vertex, count(*) AS degree FROM sym GROUP BY src)
SELECT src AS vertex, list(dst ORDER BY dst) AS neighbors FROM sym GROUP BY src
