WITH all_rows AS (
    SELECT 'records' AS table_name, id::VARCHAR AS key, NULL::BIGINT AS parent FROM records
    UNION ALL SELECT 'passwords', id::VARCHAR, record_id FROM passwords
    UNION ALL SELECT 'domain_names', id::VARCHAR, record_id FROM domain_names
    UNION ALL SELECT 'services', id::VARCHAR, record_id FROM services
    UNION ALL SELECT 'usernames', id::VARCHAR, record_id FROM usernames
    UNION ALL SELECT 'email_addresses', id::VARCHAR, record_id FROM email_addresses
    UNION ALL SELECT 'processed_files', filename, NULL FROM processed_files
),
children AS (
    SELECT unnest(['passwords', 'domain_names', 'services', 'usernames', 'email_addresses']) AS name
),
rules AS (
    SELECT name AS table_name, unnest(['null_key', 'duplicate_key', 'orphan']) AS rule FROM children
    UNION ALL SELECT 'records', unnest(['null_key', 'duplicate_key'])
    UNION ALL SELECT 'processed_files', unnest(['null_key', 'duplicate_key', 'null_success'])
),
findings AS (
    SELECT table_name, 'null_key' AS rule FROM all_rows WHERE key IS NULL
    UNION ALL SELECT table_name, 'duplicate_key'
    FROM all_rows GROUP BY table_name, key HAVING count(key) > 1
    UNION ALL SELECT table_name, 'orphan'
    FROM all_rows ANTI JOIN records ON id = parent WHERE parent IS NOT NULL
    UNION ALL SELECT 'processed_files', 'null_success' FROM processed_files WHERE success IS NULL
)
SELECT rules.*, count(findings.rule) AS violations
FROM rules LEFT JOIN findings USING (table_name, rule)
GROUP BY ALL
