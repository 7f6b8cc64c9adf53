WITH spreads AS (
    SELECT kind, count(DISTINCT record_id) AS spread, count(*) AS mentions
    FROM (
        SELECT 'password' AS kind, record_id, password AS value FROM passwords
        UNION ALL SELECT 'username', record_id, lower(trim(username, ' ')) FROM usernames
        UNION ALL SELECT 'email', record_id, email_clean FROM cleaned_emails
    )
    WHERE value <> '' AND record_id IS NOT NULL
    GROUP BY kind, value
)
SELECT
    kind,
    spread,
    count(*) AS value_count,
    sum(mentions)::BIGINT AS row_count,
    (sum(count(*)) OVER (PARTITION BY kind ORDER BY spread DESC))::BIGINT AS values_at_least
FROM spreads
GROUP BY kind, spread
