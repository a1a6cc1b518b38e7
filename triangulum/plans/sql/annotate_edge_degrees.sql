WITH t AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok FROM edge_lines),
r AS (SELECT line_id, CAST(tok[1] AS BIGINT) AS src, CAST(tok[2] AS BIGINT) AS dst FROM t WHERE len(tok) >= 2),
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM r),
sym AS (SELECT a AS src, b AS dst FROM p UNION ALL SELECT b, a FROM p WHERE a <> b),
deg AS (SELECT src AS vertex, count(*) AS degree FROM sym GROUP BY src),
ed AS (SELECT s.src, s.dst, x.degree AS src_degree, y.degree AS dst_degree
       FROM sym s JOIN deg x ON x.vertex = s.src JOIN deg y ON y.vertex = s.dst)
SELECT * FROM ed
