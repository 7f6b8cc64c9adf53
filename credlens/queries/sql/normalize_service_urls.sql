SELECT id, record_id, host, host_stripped, base_domain, coalesce(ecosystem, 'Other') AS ecosystem
FROM service_hosts LEFT JOIN ecosystem_domains USING (base_domain)
