SELECT
    split_part(email_clean, '@', 2) AS provider,
    count(*) AS leak_count,
    count(DISTINCT record_id) AS distinct_records,
    count(DISTINCT email_clean) AS distinct_addresses,
    coalesce(ecosystem, 'Other') AS ecosystem
FROM cleaned_emails LEFT JOIN ecosystem_domains ON base_domain = split_part(email_clean, '@', 2)
WHERE regexp_full_match(email_clean, '[^@]+@[^@]+')
GROUP BY ALL
