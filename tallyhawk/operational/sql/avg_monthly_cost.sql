SELECT
    count(DISTINCT (spender_id, period_year, period_month)) AS spender_months,
    round((sum(net_amount) * 1000)::HUGEINT // nullif(spender_months, 0) * 0.001, 2)::DECIMAL(18, 2) AS avg_cost
FROM expense_entries
