SELECT
    lag(file_number, 1, 414699) OVER (ORDER BY file_number) + 1 AS gap_start,
    file_number - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_count,
    count(*) OVER (ORDER BY file_number DESC) AS files_after
FROM file_numbers
WHERE file_number >= 414700
QUALIFY missing_count > 0
