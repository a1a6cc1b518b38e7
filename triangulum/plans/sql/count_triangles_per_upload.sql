WITH t AS (SELECT upload_id, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok FROM upload_lines),
i AS (SELECT upload_id,
    CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS src,
    CASE WHEN regexp_full_match(tok[2], '[+-]?[0-9]+') THEN TRY_CAST(tok[2] AS BIGINT) END AS dst
  FROM t WHERE len(tok) >= 2),
e AS (SELECT DISTINCT upload_id AS u, least(src, dst) AS a, greatest(src, dst) AS b FROM i WHERE src <> dst),
tri AS (SELECT x.u, count(*) AS n FROM e x JOIN e y ON y.u = x.u AND y.a = x.b
  JOIN e z ON z.u = x.u AND z.a = x.a AND z.b = y.b GROUP BY x.u),
m AS (SELECT u, count(*) AS n FROM e GROUP BY u)
SELECT d.upload_id, coalesce(m.n, 0)::BIGINT AS edges, coalesce(tri.n, 0)::BIGINT AS triangles
FROM (SELECT DISTINCT upload_id FROM upload_lines) d LEFT JOIN m ON m.u = d.upload_id LEFT JOIN tri ON tri.u = d.upload_id
