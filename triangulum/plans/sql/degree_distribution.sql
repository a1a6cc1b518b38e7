WITH p AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
  FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
deg AS (SELECT v AS vertex, count(*) AS degree FROM (SELECT a AS v FROM p UNION ALL SELECT b FROM p WHERE a <> b) GROUP BY v)
SELECT degree, count(*)::BIGINT AS vertices FROM deg GROUP BY degree
