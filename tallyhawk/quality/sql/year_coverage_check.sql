-- needs: read_lines
SELECT
    file_year,
    count(entry_hash) AS raw_rows,
    count(*) FILTER (is_entry) AS entry_count,
    raw_rows > 0 AND entry_count > 0 AS passed
FROM (SELECT unnest([2023, 2024, 2025, 2026]) AS file_year) LEFT JOIN read_lines USING (file_year)
GROUP BY file_year
