-- continues transcript_events.sql
-- Stable 16-hex project id of every distinct working directory.
SELECT cwd, substr(sha256(regexp_replace(cwd, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+$', '', 'g')), 1, 16) AS proj_hash
FROM (SELECT DISTINCT cwd FROM ev WHERE cwd IS NOT NULL)
