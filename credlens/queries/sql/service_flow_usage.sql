WITH pages AS (
    SELECT *, lower(regexp_replace(service_url, '^(https?://)?[^/]*/?', '')) AS path
    FROM service_mentions
)
SELECT
    base_domain,
    CASE
        WHEN regexp_matches(path, 'reset|forgot|recover') THEN 'reset'
        WHEN regexp_matches(path, 'signup|register') THEN 'signup'
        WHEN regexp_matches(path, 'login|signin') THEN 'login'
        ELSE 'other'
    END AS flow,
    count(*) AS leak_count,
    count(DISTINCT record_id) AS distinct_records
FROM pages
GROUP BY ALL
