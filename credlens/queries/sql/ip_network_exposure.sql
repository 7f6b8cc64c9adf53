WITH sightings AS (
    SELECT
        timestamp,
        nullif(trim(device_ip_addr, ' '), '') AS address,
        string_split(address, '.') AS parts
    FROM records
)
SELECT
    CASE
        WHEN address IS NULL THEN 'UNKNOWN'
        WHEN len(parts) = 4 AND list_has_all(range(256)::VARCHAR[], parts)
            THEN concat_ws('.', parts[1], parts[2], parts[3], '0/24')
        ELSE 'OTHER'
    END AS network,
    count(*) AS record_count,
    count(DISTINCT address) AS distinct_addresses,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM sightings
GROUP BY ALL
