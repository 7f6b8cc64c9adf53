WITH sized AS (SELECT *, count(*) OVER (PARTITION BY country) AS total_records FROM cohort)
SELECT
    country,
    ecosystem,
    count(DISTINCT id) AS exposed_records,
    total_records,
    100 * exposed_records / total_records AS share_pct
FROM sized JOIN service_links ON record_id = id JOIN ecosystem_domains USING (base_domain)
GROUP BY country, ecosystem, total_records
