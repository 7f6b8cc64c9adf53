SELECT domain_clean, view_base, report_base, count(*) AS leak_count
FROM observed_domains
WHERE view_base IS DISTINCT FROM report_base
GROUP BY ALL
