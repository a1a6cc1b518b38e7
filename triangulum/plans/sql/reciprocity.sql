WITH dp AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT count(*)::BIGINT AS pairs, count(r.src)::BIGINT AS reciprocated, CASE WHEN count(*) > 0 THEN count(r.src) / count(*) END AS reciprocity, (count(r.src) / 2)::BIGINT AS mutual_edges
FROM dp x LEFT JOIN dp r ON r.src = x.dst AND r.dst = x.src
