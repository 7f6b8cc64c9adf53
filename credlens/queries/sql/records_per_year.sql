SELECT
    years.year::INT AS year,
    count(id) AS record_count,
    count(id) - lag(count(id)) OVER by_year AS change,
    100 * change / nullif(lag(count(id)) OVER by_year, 0) AS growth_pct
FROM range(2019, 2023) AS years(year) LEFT JOIN cohort ON cohort.year = years.year
GROUP BY years.year
WINDOW by_year AS (ORDER BY years.year)
