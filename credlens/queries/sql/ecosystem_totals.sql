SELECT
    ecosystem,
    count(*) AS total_leaks,
    count(DISTINCT record_id || '/' || base_domain) AS total_records
FROM service_mentions JOIN ecosystem_domains USING (base_domain)
GROUP BY ALL
ORDER BY 2 DESC, 1
