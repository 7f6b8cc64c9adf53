WITH sightings AS (
    SELECT
        trim(device_ip_addr, ' ') AS address,
        timestamp,
        timestamp - lag(timestamp) OVER (PARTITION BY address ORDER BY timestamp) AS pause
    FROM records
    WHERE address <> '' AND timestamp IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 30) OVER (PARTITION BY address ORDER BY timestamp) AS n
    FROM sightings
)
SELECT
    address,
    n::INT AS episode,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    count(*) AS record_count,
    (first_seen - lag(last_seen) OVER (PARTITION BY address ORDER BY n))::INT AS days_since_previous
FROM numbered
GROUP BY address, n
