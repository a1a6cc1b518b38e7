WITH ids AS (SELECT src AS id FROM follow_edges WHERE src IS NOT NULL UNION SELECT dst FROM follow_edges WHERE dst IS NOT NULL)
SELECT id AS account_id, (SELECT count(*) FROM follow_edges WHERE src = id)::BIGINT AS as_src, (SELECT count(*) FROM follow_edges WHERE dst = id)::BIGINT AS as_dst
FROM ids WHERE id NOT IN (SELECT account_id FROM accounts)
