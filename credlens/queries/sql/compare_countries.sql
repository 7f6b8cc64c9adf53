SELECT
    country,
    count(id) AS total_records,
    avg(password_count) AS mean_passwords,
    count(*) FILTER (has_weak_password) AS weak_records,
    ((100000 * weak_records // nullif(total_records, 0) + 5) // 10) / 100 AS weak_share_pct,
    any_value(country_name) AS country_name
FROM unnest(['US', 'IN']) AS compared(country)
LEFT JOIN flagged_cohort USING (country)
LEFT JOIN countries ON alpha_2 = country
GROUP BY country
