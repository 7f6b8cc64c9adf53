-- Over whole years, the trend is orthogonal to the month levels and can be fitted on its own.
WITH trends AS (
    SELECT country, regr_slope(record_count, year(month)) AS per_year
    FROM monthly_counts
    GROUP BY ALL
),
fits AS (
    SELECT
        country,
        make_date(2023, month(month), 1) AS target,
        avg(record_count + per_year * (2023 - year(month))) AS fitted
    FROM monthly_counts JOIN trends USING (country)
    GROUP BY ALL
)
SELECT country, target AS month, if(fitted < 0.000001, 0, fitted) AS forecast FROM fits
