SELECT facts.* EXCLUDE (has_weak_password), country_name, cohort.year
FROM facts
JOIN cohort ON id = record_id
LEFT JOIN countries ON alpha_2 = upper(cohort.country)
