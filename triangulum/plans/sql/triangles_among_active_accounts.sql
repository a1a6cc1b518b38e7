WITH act AS (SELECT account_id FROM accounts WHERE status = 'active'),
k AS (SELECT src, dst FROM follow_edges WHERE src IN (SELECT account_id FROM act) AND dst IN (SELECT account_id FROM act)),
e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM k WHERE src <> dst)
SELECT (SELECT count(*) FROM (SELECT src FROM k UNION SELECT dst FROM k))::BIGINT AS vertices, (SELECT count(*) FROM e)::BIGINT AS edges,
  (SELECT count(*) FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b)::BIGINT AS triangles
