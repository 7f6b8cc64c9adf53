WITH clipped AS (SELECT least(password_count, 20) AS value FROM focus),
edges AS (
    SELECT
        unnest(range(20))::INT AS bin,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        greatest(max(value) - min(value), 1) * 0.05 AS width
    FROM clipped
    HAVING count(*) > 0
),
bins AS (SELECT bin, low + bin * width AS lower, lower + width AS upper FROM edges)
SELECT bin, lower::DOUBLE AS lower, upper::DOUBLE AS upper, count(value) AS record_count
FROM bins LEFT JOIN clipped ON value >= lower AND (value < upper OR bin = 19)
GROUP BY ALL
