SELECT
    isodow(issued_at) >= 6 AS is_weekend,
    count(*) AS entry_count,
    sum(net_amount) AS spend,
    round(count(*) * 100_000 // sum(count(*)) OVER () * 0.001, 2)::DECIMAL(5, 2) AS entry_pct
FROM expense_entries
WHERE issued_at IS NOT NULL
GROUP BY is_weekend
