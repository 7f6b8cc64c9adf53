SELECT country_name, count(*) AS record_count
FROM cohort JOIN countries ON alpha_2 = upper(country)
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 15
