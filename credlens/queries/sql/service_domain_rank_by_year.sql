WITH ranking AS (
    SELECT
        year,
        base_domain,
        (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, base_domain))::INT
            AS position,
        count(*) AS leak_count
    FROM service_mentions JOIN cohort ON cohort.id = record_id
    GROUP BY year, base_domain
)
SELECT ranking.*, earlier.position AS previous_position
FROM ranking
LEFT JOIN ranking earlier
    ON earlier.base_domain = ranking.base_domain AND earlier.year = ranking.year - 1
WHERE ranking.position <= 30
