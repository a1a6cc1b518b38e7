WITH dp AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
, ids AS (SELECT src AS id FROM dp UNION SELECT dst FROM dp)
SELECT id AS account_id, (SELECT count(*) FROM dp WHERE dst = id)::BIGINT AS followers, (SELECT count(*) FROM dp WHERE src = id)::BIGINT AS following,
  (SELECT count(*) FROM dp x JOIN dp y ON x.src = y.dst AND x.dst = y.src WHERE x.src = id)::BIGINT AS mutual
FROM ids
