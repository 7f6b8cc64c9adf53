SELECT
    country,
    report_base AS base_domain,
    count(*) AS leak_count,
    (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, report_base))::INT AS position
FROM observed_domains JOIN cohort ON cohort.id = record_id
WHERE report_base IS NOT NULL
GROUP BY country, report_base
QUALIFY position <= 20
