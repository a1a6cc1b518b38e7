WITH RECURSIVE snap AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
v AS (SELECT change_id, src, dst, lower(trim(op)) AS op, event_at FROM follow_changes
      WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND lower(trim(op)) IN ('follow', 'unfollow')
      QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingested_at, event_at, src, dst, lower(trim(op))) = 1),
days AS (SELECT unnest(range(CAST(min(event_at) AS DATE), CAST(max(event_at) AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM follow_changes),
last AS (SELECT d.day, v.src, v.dst, arg_max(v.op, (v.event_at, v.change_id)) AS op FROM days d JOIN v ON v.event_at < d.day + INTERVAL 1 DAY GROUP BY d.day, v.src, v.dst),
pres AS (SELECT d.day, s.src, s.dst FROM days d CROSS JOIN snap s
           WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.day = d.day AND l.src = s.src AND l.dst = s.dst)
         UNION SELECT day, src, dst FROM last WHERE op = 'follow'),
e AS (SELECT DISTINCT day, least(src, dst) AS a, greatest(src, dst) AS b FROM pres),
t AS (SELECT x.day, count(*) AS n FROM e x JOIN e y ON x.day = y.day AND x.b = y.a JOIN e z ON z.day = x.day AND z.a = x.a AND z.b = y.b GROUP BY x.day),
es AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM snap),
base AS (SELECT count(*) AS n FROM es x JOIN es y ON x.b = y.a JOIN es z ON z.a = x.a AND z.b = y.b),
r AS (SELECT d.day, coalesce(t.n, 0)::BIGINT AS triangles FROM days d LEFT JOIN t USING (day))
SELECT day, triangles, (triangles - coalesce(lag(triangles) OVER (ORDER BY day), (SELECT n FROM base)))::BIGINT AS delta FROM r
