WITH v AS (SELECT change_id, src, dst, lower(trim(op)) AS op, event_at FROM follow_changes
  WHERE src <> dst AND lower(trim(op)) IN ('follow', 'unfollow')
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingested_at, event_at, src, dst, lower(trim(op))) = 1),
ev AS (SELECT src, dst, 0 AS k, min(followed_at) AS t, 0 AS id, 'follow' AS op FROM follow_edges WHERE src <> dst GROUP BY src, dst
  UNION ALL SELECT src, dst, 1, event_at, change_id, op FROM v),
s AS (SELECT *, lag(op, 1, 'unfollow') OVER (PARTITION BY src, dst ORDER BY k, t, id) AS op_before FROM ev),
p AS (SELECT *, lead(t) OVER (PARTITION BY src, dst ORDER BY k, t, id) AS t_end FROM s WHERE op <> op_before)
SELECT src, dst, t AS followed_at, t_end AS unfollowed_at FROM p WHERE op = 'follow' AND (t_end IS NULL OR t_end > t)
