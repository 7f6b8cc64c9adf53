SELECT
    ['country_year', 'country', 'year', 'total'][grouping(cohort.country, cohort.year) + 1]
        AS level,
    cohort.country,
    cohort.year,
    count(*) AS record_count,
    count(*) FILTER (has_weak_password) AS weak_records,
    sum(password_count)::BIGINT AS password_count,
    sum(domain_count)::BIGINT AS domain_count,
    sum(service_count)::BIGINT AS service_count,
    sum(username_count)::BIGINT AS username_count,
    sum(email_count)::BIGINT AS email_count
FROM cohort JOIN facts ON record_id = id
GROUP BY CUBE (cohort.country, cohort.year)
HAVING count(*) > 0
