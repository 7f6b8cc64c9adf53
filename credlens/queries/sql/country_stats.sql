SELECT
    if(regexp_matches(country, '[^ ]'), trim(country, ' '), 'UNKNOWN') AS country_clean,
    count(*) AS record_count
FROM records
GROUP BY ALL
ORDER BY 2 DESC, 1
