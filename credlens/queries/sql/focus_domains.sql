SELECT record_id, observed_domains.id, domain_clean, report_base AS base_domain
FROM observed_domains JOIN cohort ON cohort.id = record_id
WHERE country = 'US' AND report_base IS NOT NULL
