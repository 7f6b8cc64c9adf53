WITH doomed AS (
    SELECT id AS gone FROM records SEMI JOIN deletion_requests ON record_id = id
)
SELECT *, rows_before - rows_deleted AS rows_after
FROM (
    SELECT 'records' AS table_name, count(*) AS rows_before, count(gone) AS rows_deleted
    FROM records LEFT JOIN doomed ON gone = id
    UNION ALL SELECT 'passwords', count(*), count(gone)
    FROM passwords LEFT JOIN doomed ON gone = record_id
    UNION ALL SELECT 'domain_names', count(*), count(gone)
    FROM domain_names LEFT JOIN doomed ON gone = record_id
    UNION ALL SELECT 'services', count(*), count(gone)
    FROM services LEFT JOIN doomed ON gone = record_id
    UNION ALL SELECT 'usernames', count(*), count(gone)
    FROM usernames LEFT JOIN doomed ON gone = record_id
    UNION ALL SELECT 'email_addresses', count(*), count(gone)
    FROM email_addresses LEFT JOIN doomed ON gone = record_id
    UNION ALL SELECT 'processed_files', count(*), 0 FROM processed_files
)
