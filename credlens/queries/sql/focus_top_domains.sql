SELECT report_base AS base_domain, count(*) AS leak_count
FROM observed_domains JOIN cohort ON cohort.id = record_id
WHERE country = 'US' AND report_base IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 20
