WITH RECURSIVE holders AS (
    SELECT email_clean, record_id
    FROM cleaned_emails SEMI JOIN records ON records.id = record_id
    WHERE email_clean <> ''
    GROUP BY email_clean, record_id
    QUALIFY count(*) OVER (PARTITION BY email_clean) <= 50
),
reachable(record_id, origin) AS (
    SELECT id, id FROM records
    UNION
    SELECT there.record_id, origin
    FROM reachable JOIN holders here USING (record_id) JOIN holders there USING (email_clean)
    WHERE origin < there.record_id
)
SELECT record_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY record_id
