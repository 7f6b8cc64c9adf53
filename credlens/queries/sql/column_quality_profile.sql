WITH raw_columns AS (
    SELECT 'records' AS table_name, 'device_ip_addr' AS column_name, list(device_ip_addr) AS cells
    FROM records
    UNION ALL SELECT 'records', 'country', list(country) FROM records
    UNION ALL SELECT 'records', 'keyboard', list(keyboard) FROM records
    UNION ALL SELECT 'passwords', 'password', list(password) FROM passwords
    UNION ALL SELECT 'domain_names', 'domain', list(domain) FROM domain_names
    UNION ALL SELECT 'services', 'service_url', list(service_url) FROM services
    UNION ALL SELECT 'usernames', 'username', list(username) FROM usernames
    UNION ALL SELECT 'email_addresses', 'email', list(email) FROM email_addresses
)
SELECT table_name, column_name, profile.*
FROM raw_columns, LATERAL (
    SELECT
        count(*) AS row_count,
        count(*) FILTER (cell IS NULL) AS null_count,
        count(*) FILTER (cell = '') AS empty_count,
        count(*) FILTER (regexp_full_match(cell, ' +')) AS blank_count,
        count(*) FILTER ((cell LIKE ' %' OR cell LIKE '% ') AND trim(cell, ' ') <> '')
            AS padded_count,
        count(DISTINCT cell) AS distinct_count,
        max(length(cell))::INT AS max_length
    FROM unnest(cells) AS column_cells(cell)
) profile
