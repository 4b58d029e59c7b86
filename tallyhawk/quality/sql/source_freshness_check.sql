WITH sources (source_name, last_loaded, warn_hours, error_hours) AS (
    SELECT 'ledger', max(loaded_at), 26, 48 FROM ledger_raw
    UNION ALL
    SELECT 'history', max(run_at), 7 * 24, 30 * 24 FROM history_responses
)
SELECT
    source_name,
    last_loaded,
    date_diff('microsecond', last_loaded, $now) / 3_600_000_000 AS age_hours,
    CASE
        WHEN last_loaded IS NULL OR age_hours > error_hours THEN 'error'
        WHEN age_hours > warn_hours THEN 'warn'
        ELSE 'pass'
    END AS outcome
FROM sources
