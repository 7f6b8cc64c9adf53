SELECT
    view_base AS base_domain,
    count(*) AS leak_count,
    count(DISTINCT record_id) AS distinct_records
FROM observed_domains
WHERE view_base IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
