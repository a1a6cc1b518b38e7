WITH t AS (SELECT file_name, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok FROM edge_lines),
f AS (SELECT file_name, len(tok) AS n, (regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL) AS ok,
             TRY_CAST(tok[1] AS BIGINT) AS s, TRY_CAST(tok[2] AS BIGINT) AS d FROM t)
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE n < 2)::BIGINT AS short,
  count(*) FILTER (WHERE n = 2)::BIGINT AS exact_two, count(*) FILTER (WHERE n >= 3)::BIGINT AS extra,
  count(*) FILTER (WHERE n >= 2 AND NOT ok)::BIGINT AS bad, count(*) FILTER (WHERE n >= 2 AND ok AND s = d)::BIGINT AS self_pairs
FROM f GROUP BY file_name
