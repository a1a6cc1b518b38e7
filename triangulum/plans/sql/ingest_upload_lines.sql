WITH t AS (SELECT line_id, upload_id, uploader_id, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS tok FROM upload_lines),
s AS (SELECT line_id, upload_id, uploader_id,
        CASE WHEN len(tok) < 2 THEN 'skipped' WHEN (regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL) THEN 'edge' ELSE 'bad' END AS status,
        tok FROM t)
SELECT line_id, upload_id, status, CASE WHEN status = 'edge' THEN CAST(tok[1] AS BIGINT) END AS src, CASE WHEN status = 'edge' THEN CAST(tok[2] AS BIGINT) END AS dst FROM s
