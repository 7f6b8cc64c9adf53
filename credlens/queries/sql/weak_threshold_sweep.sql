SELECT
    threshold,
    (SELECT count(*) FROM token_counts WHERE occurrences > threshold) AS weak_tokens,
    (SELECT coalesce(sum(occurrences), 0)::BIGINT FROM token_counts WHERE occurrences > threshold)
        AS weak_rows,
    holders.weak_records,
    100 * holders.weak_records / (SELECT nullif(count(*), 0) FROM records) AS weak_share_pct
FROM unnest([10, 50, 100, 500, 1000, 5000]) AS sweep(threshold), LATERAL (
    SELECT count(DISTINCT record_id) AS weak_records
    FROM passwords JOIN token_counts USING (password) JOIN records ON records.id = record_id
    WHERE occurrences > threshold
) holders
