-- needs: hashed_lines
SELECT entry_hash, count(*) AS copies, min(file_year) AS first_file_year, max(file_year) AS last_file_year
FROM hashed_lines
GROUP BY entry_hash
HAVING copies > 1
