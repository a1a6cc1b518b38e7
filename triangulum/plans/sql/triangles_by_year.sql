WITH e AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, year(min(followed_at)) AS y FROM follow_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2),
t AS (SELECT greatest(x.y, y.y, z.y) AS y FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
yrs AS (SELECT unnest(range(year(min(followed_at)), year(max(followed_at)) + 1)) AS year FROM follow_edges)
SELECT CAST(year AS INTEGER) AS year, (SELECT count(*) FROM e WHERE e.y <= yrs.year)::BIGINT AS edges, (SELECT count(*) FROM t WHERE t.y <= yrs.year)::BIGINT AS triangles FROM yrs
