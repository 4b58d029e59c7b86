-- needs: ledger_staging
SELECT
    midnight::DATE AS calendar_day,
    year(midnight)::INTEGER AS calendar_year,
    month(midnight)::INTEGER AS calendar_month,
    date_trunc('month', midnight)::DATE AS period,
    isodow(midnight)::INTEGER AS iso_weekday,
    iso_weekday >= 6 AS is_weekend,
    coalesce(date_diff('month', midnight, latest_period) >= 4, false) AS is_closed,
    is_closed AND coalesce(period < first_break, true) AS is_comparable
FROM (
    SELECT
        unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY)) AS midnight,
        (SELECT max(period) FROM ledger_staging) AS latest_period,
        (SELECT min(break_start) FROM publication_breaks) AS first_break
)
