WITH held AS (
    SELECT record_id, password, count(*) AS repeats, distinct_records > 1 AS is_shared
    FROM passwords JOIN token_counts USING (password)
    WHERE record_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    record_id,
    sum(repeats)::BIGINT AS token_rows,
    count(*) AS distinct_tokens,
    max(repeats) AS max_repeats,
    count(*) FILTER (is_shared) AS shared_tokens,
    (token_rows - distinct_tokens) / token_rows AS reuse_ratio
FROM held
GROUP BY record_id
