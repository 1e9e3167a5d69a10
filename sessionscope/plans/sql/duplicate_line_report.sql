-- Files with repeated line texts or malformed lines (not a JSON object).
SELECT org, dev, proj, file_name, count(*) AS lines, count(*) - count(DISTINCT line) AS repeated,
       count(*) FILTER (WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) AS malformed
FROM transcript_lines GROUP BY ALL
HAVING count(*) - count(DISTINCT line) > 0 OR count(*) FILTER (WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) > 0
