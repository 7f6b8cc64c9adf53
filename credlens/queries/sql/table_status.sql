SELECT table_name, true AS present, row_count
FROM (
    SELECT 'records' AS table_name, count(*) AS row_count FROM records
    UNION ALL SELECT 'passwords', count(*) FROM passwords
    UNION ALL SELECT 'domain_names', count(*) FROM domain_names
    UNION ALL SELECT 'services', count(*) FROM services
    UNION ALL SELECT 'usernames', count(*) FROM usernames
    UNION ALL SELECT 'email_addresses', count(*) FROM email_addresses
    UNION ALL SELECT 'processed_files', count(*) FROM processed_files
)
