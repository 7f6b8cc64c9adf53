SELECT
    base_domain,
    count(*) AS total_records,
    count(*) FILTER (has_weak_password) AS weak_records,
    ((100000 * weak_records // total_records + 5) // 10) / 100 AS weak_share_pct
FROM service_links JOIN flagged_cohort ON id = record_id
GROUP BY base_domain
