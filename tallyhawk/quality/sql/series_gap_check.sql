-- needs: ledger_staging
WITH in_term AS (SELECT * FROM ledger_staging WHERE term = 57),
months AS (SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM in_term)
SELECT period, count(entry_hash) AS entry_count, entry_count = 0 AS is_gap
FROM months LEFT JOIN in_term USING (period)
GROUP BY period
