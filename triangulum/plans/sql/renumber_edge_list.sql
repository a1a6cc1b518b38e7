WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok FROM edge_lines),
e AS (SELECT CAST(tok[1] AS BIGINT) AS src, CAST(tok[2] AS BIGINT) AS dst FROM t WHERE len(tok) >= 2),
n AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS k FROM (SELECT src AS id FROM e UNION SELECT dst FROM e))
SELECT DISTINCT least(x.k, y.k)::INT AS u, greatest(x.k, y.k)::INT AS v
FROM e JOIN n x ON x.id = e.src JOIN n y ON y.id = e.dst WHERE e.src <> e.dst
