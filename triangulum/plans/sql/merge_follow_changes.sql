WITH snap AS (SELECT src, dst, min(followed_at) AS followed_at FROM follow_edges
              WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY src, dst),
v AS (SELECT change_id, src, dst, lower(trim(op)) AS op, event_at FROM follow_changes
      WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND lower(trim(op)) IN ('follow', 'unfollow')
      QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingested_at, event_at, src, dst, lower(trim(op))) = 1),
last AS (SELECT src, dst, arg_max(op, (event_at, change_id)) AS op, max(event_at) AS event_at FROM v GROUP BY src, dst),
cur AS (SELECT coalesce(s.src, l.src) AS src, coalesce(s.dst, l.dst) AS dst,
               CASE WHEN l.op = 'follow' THEN l.event_at ELSE s.followed_at END AS followed_at
        FROM snap s FULL JOIN last l ON s.src = l.src AND s.dst = l.dst
        WHERE l.op IS NULL OR l.op = 'follow')
SELECT * FROM cur
