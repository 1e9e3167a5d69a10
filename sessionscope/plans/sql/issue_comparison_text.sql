-- Title, a period and the symptom section of every issue.
SELECT number, title || '. ' ||
       substr(regexp_replace(regexp_extract(body, '(?s)## Симптом\s+(.+?)(\n##|$)', 1), '^\s+|\s+$', '', 'g'), 1, 1000) AS text
FROM issue_snapshot
