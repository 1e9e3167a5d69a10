-- Files, tenants, projects, lines and latest landing per developer.
SELECT dev, count(DISTINCT (org, proj, file_name)) AS files, count(DISTINCT org) AS orgs,
       count(DISTINCT proj) AS projects, count(*) AS lines, timezone('UTC', max(file_modified)) AS last_landed
FROM transcript_lines GROUP BY dev
