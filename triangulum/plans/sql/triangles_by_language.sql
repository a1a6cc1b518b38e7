WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
, l AS (SELECT account_id, lower(trim(lang)) AS lang FROM accounts WHERE lang IS NOT NULL),
t AS (SELECT la.lang FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b
      JOIN l la ON la.account_id = x.a JOIN l lb ON lb.account_id = x.b JOIN l lc ON lc.account_id = y.b
      WHERE la.lang = lb.lang AND lb.lang = lc.lang)
SELECT lang, count(*)::BIGINT AS accounts, (SELECT count(*) FROM t WHERE t.lang = l.lang)::BIGINT AS triangles FROM l GROUP BY lang
