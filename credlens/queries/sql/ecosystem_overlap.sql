WITH exposed AS (
    SELECT record_id AS id, string_agg(DISTINCT ecosystem, '+' ORDER BY ecosystem) AS names
    FROM service_links JOIN ecosystem_domains USING (base_domain)
    GROUP BY ALL
)
SELECT coalesce(names, '') AS ecosystems, count(*) AS record_count
FROM records LEFT JOIN exposed USING (id)
GROUP BY ALL
