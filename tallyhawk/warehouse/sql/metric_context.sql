-- needs: monthly_deviation, party_misattribution
WITH first_break AS (
    SELECT * FROM publication_breaks WHERE break_start IS NOT NULL ORDER BY break_start, category_code LIMIT 1
),
basis AS (
    SELECT
        min(period) AS window_start,
        max(period) AS window_end,
        count(DISTINCT period) AS window_months,
        (SELECT max(period) FROM ledger_staging) AS latest_period,
        (SELECT max(loaded_at) FROM ledger_staging) AS data_as_of
    FROM monthly_deviation
    WHERE is_comparable
)
SELECT
    *,
    date_diff('second', data_as_of, $now) / 3600 AS age_hours,
    age_hours <= 26 AS within_sla,
    (SELECT round(sum(abs(spend_error)) * 0.5, 2) FROM party_misattribution) AS misattributed_spend,
    (SELECT category_code FROM first_break) AS break_category,
    (SELECT break_start FROM first_break) AS break_start
FROM basis
