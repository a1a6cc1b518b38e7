WITH erased AS (
    SELECT account_id AS id, abs(account_id::HUGEINT)::VARCHAR AS digits FROM accounts WHERE status = 'deactivated'
), named AS (
    SELECT 'accounts' AS table_name, account_id IN (SELECT id FROM erased) AS gone FROM accounts
    UNION ALL
    SELECT 'follow_edges', coalesce(src IN (SELECT id FROM erased), false) OR coalesce(dst IN (SELECT id FROM erased), false) FROM follow_edges
    UNION ALL
    SELECT 'follow_changes', coalesce(src IN (SELECT id FROM erased), false) OR coalesce(dst IN (SELECT id FROM erased), false) FROM follow_changes
    UNION ALL
    SELECT 'saved_wedges', coalesce(apex IN (SELECT id FROM erased), false) OR coalesce(a IN (SELECT id FROM erased), false)
           OR coalesce(b IN (SELECT id FROM erased), false) FROM saved_wedges
    UNION ALL
    SELECT 'edge_lines', list_has_any([regexp_replace(r, '^0+([0-9])', '\1') FOR r IN regexp_extract_all(line, '[0-9]+')],
                                      (SELECT coalesce(list(digits), []) FROM erased)) FROM edge_lines
    UNION ALL
    SELECT 'upload_lines', coalesce(uploader_id IN (SELECT id FROM erased), false)
           OR list_has_any([regexp_replace(r, '^0+([0-9])', '\1') FOR r IN regexp_extract_all(line, '[0-9]+')],
                           (SELECT coalesce(list(digits), []) FROM erased)) FROM upload_lines
)
SELECT table_name, count(*) FILTER (NOT coalesce(gone, false)) AS kept, count(*) FILTER (coalesce(gone, false)) AS removed
FROM named GROUP BY table_name
