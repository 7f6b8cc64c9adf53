SELECT base_domain, count(*) AS leak_count, count(DISTINCT record_id) AS distinct_records
FROM service_mentions
GROUP BY ALL
ORDER BY 2 DESC, 1
