SELECT
    count(*) AS record_count,
    avg(password_count) AS mean,
    stddev_samp(password_count) AS std,
    min(password_count) AS min,
    quantile_cont(password_count, 0.25) AS p25,
    quantile_cont(password_count, 0.5) AS p50,
    quantile_cont(password_count, 0.75) AS p75,
    max(password_count) AS max
FROM focus
