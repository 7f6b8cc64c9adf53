SELECT id, record_id, domain_clean, report_base AS base_domain
FROM observed_domains
WHERE report_base IS NOT NULL
