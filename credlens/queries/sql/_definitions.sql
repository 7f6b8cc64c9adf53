WITH cohort AS (
    SELECT *, year(timestamp)::INT AS year
    FROM records
    WHERE year(timestamp) BETWEEN 2019 AND 2022 AND country NOT IN ('', 'UNKNOWN')
),
token_counts AS (
    SELECT password, count(*) AS occurrences, count(DISTINCT record_id) AS distinct_records
    FROM passwords
    WHERE password <> ''
    GROUP BY ALL
),
password_facts AS (
    SELECT
        r.*,
        (SELECT count(*) FROM passwords WHERE record_id = r.id) AS password_count,
        EXISTS (
            FROM passwords JOIN token_counts USING (password)
            WHERE record_id = r.id AND occurrences > 500
        ) AS has_weak_password
    FROM records r
),
facts AS (
    SELECT
        id AS record_id, country, timestamp, device_ip_addr, password_count,
        (SELECT count(*) FROM domain_names c WHERE c.record_id = r.id) AS domain_count,
        (SELECT count(*) FROM services c WHERE c.record_id = r.id) AS service_count,
        (SELECT count(*) FROM usernames c WHERE c.record_id = r.id) AS username_count,
        (SELECT count(*) FROM email_addresses c WHERE c.record_id = r.id) AS email_count,
        has_weak_password
    FROM password_facts r
),
flagged_cohort AS (FROM password_facts SEMI JOIN cohort USING (id)),
focus AS (FROM flagged_cohort WHERE country = 'US'),
service_hosts AS (
    SELECT
        *,
        lower(regexp_extract(service_url, '^(?:https?://)?([^/]*)', 1)) AS host,
        regexp_replace(host, '^(www|m|login|accounts)\.', '') AS host_stripped,
        string_split(host_stripped, '.')[-2:] AS tail,
        if(list_contains(tail, ''), host_stripped, array_to_string(tail, '.')) AS base_domain
    FROM services
    WHERE service_url <> ''
),
service_mentions AS (FROM service_hosts WHERE base_domain <> ''),
service_links AS (
    SELECT DISTINCT record_id, base_domain FROM service_mentions WHERE record_id IS NOT NULL
),
observed_domains AS (
    SELECT
        id,
        record_id,
        lower(trim(domain, ' ')) AS domain_clean,
        regexp_replace(domain_clean, '^(www|m|login|accounts)\.', '') AS stripped,
        string_split(stripped, '.')[-2:] AS tail,
        nullif(if(list_contains(tail, ''), stripped, array_to_string(tail, '.')), '') AS view_base,
        CASE WHEN regexp_full_match(domain_clean, '[a-z0-9.-]*\.[a-z0-9.-]*')
            THEN regexp_extract(domain_clean, '[^.]*\.[^.]*$')
        END AS report_base
    FROM domain_names
    WHERE domain <> ''
),
cleaned_emails AS (
    SELECT id, record_id, lower(trim(email, ' ')) AS email_clean
    FROM email_addresses
    WHERE email <> ''
),
monthly_counts AS (
    SELECT grid.country, grid.month::DATE AS month, count(cohort.id) AS record_count
    FROM (
        SELECT
            country,
            unnest(range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 MONTH)) AS month
        FROM (SELECT DISTINCT country FROM cohort)
    ) grid
    LEFT JOIN cohort
        ON cohort.country = grid.country AND date_trunc('month', timestamp) = grid.month
    GROUP BY ALL
),
file_numbers AS (
    SELECT
        filename,
        try_cast(regexp_extract(filename, '^[0-9]+') AS BIGINT) AS digits,
        CASE WHEN printf('%07d.json', digits) = filename THEN digits END AS file_number
    FROM device_files
)
