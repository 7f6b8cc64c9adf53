SELECT
    coalesce(nullif(trim(country, ' '), ''), 'UNKNOWN') AS country_clean,
    coalesce(nullif(lower(trim(keyboard, ' ')), ''), 'UNKNOWN') AS keyboard_clean,
    count(*) AS record_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY country_clean) AS share_pct
FROM records
GROUP BY country_clean, keyboard_clean
