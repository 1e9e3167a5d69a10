-- Secret and e-mail matches per tenant and entity over the raw text of every line.
WITH patterns(entity, rx) AS (VALUES
    ('EMAIL_ADDRESS', '(?i)[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
    ('JWT', '(?i)eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+'),
    ('ANTHROPIC_KEY', '(?i)sk-ant-[A-Za-z0-9_-]{30,}'),
    ('GH_PAT', '(?i)(ghp|gh_pat|gho|ghu|ghs|ghr)_[A-Za-z0-9_]{20,}'),
    ('GCS_HMAC', '(?i)GOOG1E[A-Z0-9]{56,}'),
    ('AWS_KEY', '(?i)AKIA[A-Z0-9]{16}')
), m AS (
    SELECT l.org, p.entity, len(regexp_extract_all(l.line, p.rx)) AS n FROM transcript_lines l, patterns p
)
SELECT org, entity, sum(n)::BIGINT AS matches, count(*) FILTER (WHERE n > 0) AS lines FROM m GROUP BY ALL HAVING sum(n) > 0
