-- needs: keyed_entries
SELECT
    count(*) AS entry_count,
    count(*) FILTER (is_inconsistent) AS inconsistent_count,
    inconsistent_count / nullif(entry_count, 0) AS inconsistent_share,
    1000 * inconsistent_count <= 3 * entry_count AS passed
FROM keyed_entries
