WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok FROM edge_lines),
l AS (SELECT CAST(tok[1] AS BIGINT) AS src, CAST(tok[2] AS BIGINT) AS dst FROM t WHERE len(tok) >= 2),
c AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM l WHERE src <> dst),
f AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst)
SELECT a, b, 'crawl' AS found_in FROM c ANTI JOIN f USING (a, b)
UNION ALL SELECT a, b, 'follows' FROM f ANTI JOIN c USING (a, b)
