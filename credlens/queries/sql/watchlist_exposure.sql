WITH entries AS (SELECT watch_id, kind, nullif(lower(trim(term, ' ')), '') AS term FROM watchlist),
matches AS (
    SELECT watch_id, record_id
    FROM entries JOIN cleaned_emails ON email_clean = term
    WHERE kind = 'email'
    UNION ALL
    SELECT watch_id, record_id
    FROM entries JOIN observed_domains ON ends_with('.' || domain_clean, '.' || term)
    WHERE kind = 'domain'
)
SELECT
    entries.watch_id,
    count(matches.watch_id) AS leak_count,
    count(DISTINCT record_id) AS distinct_records,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM entries LEFT JOIN matches USING (watch_id) LEFT JOIN records ON id = record_id
GROUP BY ALL
