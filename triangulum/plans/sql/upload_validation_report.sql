WITH t AS (SELECT line_id, upload_id, uploader_id, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok FROM upload_lines),
s AS (SELECT line_id, upload_id, uploader_id,
        CASE WHEN len(tok) < 2 THEN 'skipped' WHEN (regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL) THEN 'edge' ELSE 'bad' END AS status,
        tok FROM t)
SELECT upload_id, max(uploader_id) AS uploader_id, count(*)::BIGINT AS lines, count(*) FILTER (WHERE status = 'edge')::BIGINT AS edges,
  count(*) FILTER (WHERE status = 'skipped')::BIGINT AS skipped, count(*) FILTER (WHERE status = 'bad')::BIGINT AS bad,
  count(*) FILTER (WHERE status = 'bad') = 0 AND count(*) FILTER (WHERE status = 'edge') >= 1 AS accepted
FROM s GROUP BY upload_id
