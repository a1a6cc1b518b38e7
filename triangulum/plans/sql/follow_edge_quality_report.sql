SELECT
  (SELECT count(*) FROM follow_edges)::BIGINT AS rows,
  (SELECT count(*) FROM follow_edges WHERE src IS NULL OR dst IS NULL)::BIGINT AS null_endpoint,
  (SELECT count(*) FROM follow_edges WHERE src = dst)::BIGINT AS self_follows,
  ((SELECT count(*) FROM follow_edges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM follow_edges)))::BIGINT AS exact_repeats,
  ((SELECT count(*) FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)))::BIGINT AS repeated_pairs,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst) x
     WHERE EXISTS (SELECT 1 FROM follow_edges y WHERE y.src = x.dst AND y.dst = x.src))::BIGINT AS reciprocal_pairs,
  (SELECT count(*) FROM follow_edges f
     WHERE (f.src IS NOT NULL AND f.src NOT IN (SELECT account_id FROM accounts))
        OR (f.dst IS NOT NULL AND f.dst NOT IN (SELECT account_id FROM accounts)))::BIGINT AS dangling,
  (SELECT count(*) FROM follow_edges WHERE loaded_at > followed_at + INTERVAL 2 DAY)::BIGINT AS late
