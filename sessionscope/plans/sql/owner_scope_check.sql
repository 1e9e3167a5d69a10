-- Each stored tenant with its normalised owner and whether it is valid and readable.
SELECT org, owner, valid, valid AND org = owner AS readable, lines FROM (
    SELECT org, lower(regexp_replace(org, '^\s+|\s+$', '', 'g')) AS owner,
           regexp_full_match(lower(regexp_replace(org, '^\s+|\s+$', '', 'g')), '[a-z0-9][a-z0-9-]{0,38}') AS valid,
           count(*) AS lines
    FROM transcript_lines GROUP BY org)
