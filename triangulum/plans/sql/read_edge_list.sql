WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok FROM edge_lines)
SELECT CAST(tok[1] AS BIGINT) AS src, CAST(tok[2] AS BIGINT) AS dst FROM t WHERE len(tok) >= 2
