SELECT
    country,
    count(*) AS total_records,
    count(*) FILTER (has_weak_password) AS weak_records,
    ((100000 * weak_records // total_records + 5) // 10) / 100 AS weak_share_pct,
    any_value(country_name) AS country_name
FROM flagged_cohort LEFT JOIN countries ON alpha_2 = upper(country)
GROUP BY country
HAVING total_records > 500
ORDER BY 4 DESC, 1
LIMIT 15
