SELECT table_name, record_id, count(*) AS row_count
FROM (
    SELECT 'agg_passwords' AS table_name, record_id FROM passwords
    UNION ALL SELECT 'agg_domains', record_id FROM domain_names
    UNION ALL SELECT 'agg_services', record_id FROM services
    UNION ALL SELECT 'agg_usernames', record_id FROM usernames
    UNION ALL SELECT 'agg_emails', record_id FROM email_addresses
)
GROUP BY ALL
