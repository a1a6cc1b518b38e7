SELECT change_id, src, dst, lower(trim(op)) AS op, event_at, ingested_at,
  (count(*) OVER (PARTITION BY change_id))::BIGINT AS deliveries
FROM follow_changes
QUALIFY row_number() OVER (PARTITION BY change_id
  ORDER BY ingested_at, event_at NULLS LAST, src NULLS LAST, dst NULLS LAST, lower(trim(op)) NULLS LAST) = 1
