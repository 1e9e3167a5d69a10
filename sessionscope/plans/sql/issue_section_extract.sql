-- Symptom and fix sections of every issue body, stripped and cut to 1000 characters.
SELECT number,
       substr(regexp_replace(regexp_extract(body, '(?s)## Симптом\s+(.+?)(\n##|$)', 1), '^\s+|\s+$', '', 'g'), 1, 1000) AS symptom,
       substr(regexp_replace(regexp_extract(body, '(?s)## Fix\s+(.+?)(\n##|$)', 1), '^\s+|\s+$', '', 'g'), 1, 1000) AS fix
FROM issue_snapshot
