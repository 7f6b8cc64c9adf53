WITH RECURSIVE links AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY base_domain) AS domain_degree,
        count(*) OVER (PARTITION BY record_id) AS device_degree,
        count(DISTINCT base_domain) OVER () AS domains
    FROM service_links
),
scores(iteration, base_domain, distinct_records, score) AS (
    SELECT DISTINCT 0, base_domain, domain_degree, 1 / domains FROM links
    UNION ALL
    SELECT iteration + 1, base_domain, count(*), 0.15 / domains + 0.85 * sum(got / device_degree)
    FROM (
        SELECT iteration, record_id, sum(score / domain_degree) AS got
        FROM scores JOIN links USING (base_domain)
        WHERE iteration < 20
        GROUP BY ALL
    ) JOIN links USING (record_id)
    GROUP BY iteration, base_domain, domains
)
SELECT base_domain, distinct_records, score FROM scores WHERE iteration = 20
