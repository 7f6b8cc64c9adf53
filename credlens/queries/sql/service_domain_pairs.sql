WITH links AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY base_domain) AS reach,
        count(DISTINCT record_id) OVER () AS devices
    FROM service_links
)
SELECT
    a.base_domain AS domain_a,
    b.base_domain AS domain_b,
    count(*) AS shared_records,
    a.reach AS records_a,
    b.reach AS records_b,
    shared_records * devices / (a.reach * b.reach) AS lift,
    shared_records / (a.reach + b.reach - shared_records) AS jaccard
FROM links a JOIN links b USING (record_id, devices)
WHERE a.base_domain < b.base_domain
GROUP BY a.base_domain, b.base_domain, a.reach, b.reach, devices
HAVING shared_records >= greatest(5, devices / 1000)
