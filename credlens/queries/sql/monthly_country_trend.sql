SELECT
    *,
    record_count - lag(record_count) OVER by_month AS change,
    avg(record_count) OVER (by_month ROWS 2 PRECEDING) AS moving_mean,
    (sum(record_count) OVER by_month)::BIGINT AS running_total
FROM monthly_counts
WINDOW by_month AS (PARTITION BY country ORDER BY month)
