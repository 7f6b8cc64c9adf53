WITH RECURSIVE devices AS (SELECT count(DISTINCT record_id) FROM service_links),
held(record_id, members) AS (
    SELECT DISTINCT record_id, []::VARCHAR[] FROM service_links
    UNION ALL
    SELECT record_id, list_append(members, base_domain)
    FROM held JOIN service_links USING (record_id)
    WHERE base_domain > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, base_domain) >= greatest(10, (FROM devices) / 100)
)
SELECT
    array_to_string(members, '/') AS base_domains,
    len(members)::INT AS set_size,
    count(*) AS record_count,
    count(*) / (FROM devices) AS support
FROM held
WHERE len(members) > 1
GROUP BY members
