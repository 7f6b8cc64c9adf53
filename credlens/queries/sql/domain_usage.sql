SELECT domain_clean, count(*) AS leak_count, count(DISTINCT record_id) AS distinct_records
FROM observed_domains
GROUP BY ALL
ORDER BY 2 DESC, 1
