-- Outbox body lines matching any denylist pattern, case-insensitively.
WITH p AS (
    SELECT '(?i)' || string_agg('(?:' || pattern || ')', '|') AS rx FROM denylist
    WHERE regexp_replace(pattern, '^\s+|\s+$', '', 'g') <> '' AND NOT starts_with(regexp_replace(pattern, '^\s+|\s+$', '', 'g'), '#')
), l AS (
    SELECT outbox_id, unnest(string_split(body, chr(10))) AS line, unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
    FROM issue_outbox
)
SELECT outbox_id, line_no::INTEGER AS line_no, line FROM l, p WHERE p.rx IS NOT NULL AND regexp_matches(line, p.rx)
