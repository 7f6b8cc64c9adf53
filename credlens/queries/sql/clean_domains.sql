SELECT id, record_id, domain_clean FROM observed_domains
