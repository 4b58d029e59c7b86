-- A fault counts in the run of the file in which it first shows, and in all later runs.
-- needs: attributed_entries
WITH faults (file_year, check_name, found) AS (
    SELECT file_year, 'rejects', NOT is_entry FROM read_lines
    UNION ALL
    SELECT file_year, 'repeated_hash', row_number() OVER (PARTITION BY entry_hash ORDER BY file_year) = 2
    FROM attributed_entries
    UNION ALL
    SELECT file_year, checks.*
    FROM attributed_entries, LATERAL (
        VALUES
            ('missing_version', NOT is_office AND version_key IS NULL),
            ('missing_vendor', vendor_key IS NULL),
            ('unclassified_category', expense_group IS NULL),
            ('forbidden_negative', is_forbidden_credit),
            ('inconsistent_amounts', is_inconsistent),
            ('party_drift', version_key IS NOT NULL AND party IS DISTINCT FROM party_at_spend)
    ) AS checks
),
runs AS (
    SELECT DISTINCT
        file_year,
        unnest([
            'rejects', 'repeated_hash', 'missing_version', 'missing_vendor', 'unclassified_category',
            'forbidden_negative', 'inconsistent_amounts', 'party_drift'
        ]) AS check_name
    FROM ledger_raw
),
outcomes AS (
    SELECT
        r.file_year,
        r.check_name,
        if(r.check_name = 'party_drift', 'warn', 'error') AS severity,
        count(*) FILTER (found) AS violations,
        1000 * violations <= if(r.check_name = 'inconsistent_amounts', 3 * count(found), 0) AS passed
    FROM runs AS r LEFT JOIN faults AS f ON f.check_name = r.check_name AND f.file_year <= r.file_year
    GROUP BY r.file_year, r.check_name
),
gated AS (SELECT *, bool_and(passed OR severity = 'warn') OVER (PARTITION BY file_year) AS published FROM outcomes)
SELECT *, max(file_year) FILTER (published) OVER (ORDER BY file_year) AS serving_year FROM gated
