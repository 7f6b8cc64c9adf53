WITH labels AS (
    SELECT 'vw_top_domains' AS view_name, histogram(domain_clean) AS counts FROM observed_domains
    UNION ALL SELECT 'vw_password_frequency', histogram(nullif(password, '')) FROM passwords
    UNION ALL SELECT 'vw_country_stats',
        histogram(coalesce(nullif(trim(country, ' '), ''), 'UNKNOWN')) FROM records
    UNION ALL SELECT 'vw_service_usage', histogram(lower(trim(service_url, ' '))) FROM service_hosts
    UNION ALL SELECT 'vw_service_host_usage', histogram(host) FROM service_hosts
    UNION ALL SELECT 'vw_service_domain_usage', histogram(base_domain) FROM service_mentions
    UNION ALL SELECT 'vw_domain_base_usage', histogram(view_base) FROM observed_domains
)
SELECT
    view_name,
    coalesce(cardinality(counts), 0)::BIGINT AS row_count,
    coalesce(list_sum(map_values(counts)), 0)::BIGINT AS count_total,
    coalesce(list_max(map_values(counts)), 0)::BIGINT AS count_max
FROM labels
