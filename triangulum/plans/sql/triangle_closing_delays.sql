WITH e AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(epoch_us(followed_at)) AS t
  FROM follow_edges WHERE src <> dst GROUP BY 1, 2),
tri AS (SELECT list_sort([x.t, y.t, z.t]) AS s FROM e x JOIN e y ON y.a = x.b JOIN e z ON z.a = x.a AND z.b = y.b)
SELECT (s[3] - s[2]) // 86400000000 AS delay_days, count(*)::BIGINT AS triangles FROM tri GROUP BY 1
