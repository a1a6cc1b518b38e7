WITH d AS (SELECT lower(trim(op)) AS op, event_at, ingested_at FROM follow_changes
  QUALIFY row_number() OVER (PARTITION BY change_id
    ORDER BY ingested_at, event_at NULLS LAST, src NULLS LAST, dst NULLS LAST, lower(trim(op)) NULLS LAST) = 1),
w AS (SELECT date_trunc('hour', event_at) AS window_start, op, ingested_at < date_trunc('hour', event_at) + INTERVAL 2 HOUR AS on_time
      FROM d WHERE op IN ('follow', 'unfollow'))
SELECT window_start, count(*) FILTER (WHERE on_time AND op = 'follow')::BIGINT AS follows,
  count(*) FILTER (WHERE on_time AND op = 'unfollow')::BIGINT AS unfollows, count(*) FILTER (WHERE NOT on_time)::BIGINT AS late
FROM w GROUP BY window_start
