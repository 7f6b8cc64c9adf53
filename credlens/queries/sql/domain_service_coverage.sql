WITH as_domain AS (
    SELECT DISTINCT record_id, view_base AS base_domain
    FROM observed_domains
    WHERE record_id IS NOT NULL AND view_base IS NOT NULL
)
SELECT
    base_domain,
    count(*) FILTER (as_domain.record_id = service_links.record_id) AS both_records,
    count(*) FILTER (service_links.record_id IS NULL) AS domain_only_records,
    count(*) FILTER (as_domain.record_id IS NULL) AS service_only_records
FROM as_domain FULL JOIN service_links USING (record_id, base_domain)
GROUP BY ALL
