SELECT
    period_year,
    count(*) AS entry_count,
    sum(net_amount) AS spend,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM expense_entries
GROUP BY period_year
