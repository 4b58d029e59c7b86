-- needs: keyed_entries
SELECT
    *,
    lag(period) OVER (PARTITION BY spender_id ORDER BY period) AS previous_period,
    (date_diff('month', previous_period, period) - 1)::INTEGER AS empty_months
FROM (SELECT DISTINCT spender_id, period FROM keyed_entries WHERE term = 57 AND NOT is_office AND is_closed)
QUALIFY empty_months >= 3
