SELECT
    if(has_weak_password, 'weak', 'non_weak') AS category,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM focus
GROUP BY category
ORDER BY 2 DESC, 1
