WITH gap AS (
    SELECT min(candidate) AS number
    FROM (SELECT 414700 AS candidate UNION SELECT file_number::HUGEINT + 1 FROM file_numbers)
    ANTI JOIN file_numbers ON file_number = candidate
    WHERE candidate >= 414700
)
SELECT
    filename,
    file_number,
    CASE
        WHEN file_number IS NULL THEN 'bad_name'
        WHEN file_number < 414700 THEN 'before_start'
        WHEN file_number > (FROM gap) THEN 'past_gap'
        WHEN filename IN (SELECT filename FROM processed_files) THEN 'processed'
        ELSE 'pending'
    END AS status
FROM file_numbers
