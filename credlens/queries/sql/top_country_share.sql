WITH named AS (
    SELECT country_name, count(*) AS record_count, sum(count(*)) OVER () AS total
    FROM cohort LEFT JOIN countries ON alpha_2 = upper(country)
    GROUP BY country_name
)
SELECT
    country_name,
    (row_number() OVER by_rank)::INT AS position,
    record_count,
    100 * record_count / total AS share_pct,
    100 * sum(record_count) OVER by_rank / total AS cumulative_pct
FROM named
WHERE country_name IS NOT NULL
WINDOW by_rank AS (ORDER BY record_count DESC, country_name)
QUALIFY position <= 15
