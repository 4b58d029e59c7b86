-- needs: ledger_staging
WITH years AS (
    SELECT category_code, year(period)::INTEGER AS period_year, count(*) AS entry_count
    FROM ledger_staging
    WHERE term = 57
    GROUP BY ALL
),
compared AS (
    SELECT
        y.*,
        coalesce(n.entry_count, 0) AS next_count,
        EXISTS (
            FROM publication_breaks AS b
            WHERE b.category_code = y.category_code AND year(break_start) <= y.period_year + 1
        ) AS is_exempt
    FROM years AS y
    LEFT JOIN years AS n ON n.category_code = y.category_code AND n.period_year = y.period_year + 1
    WHERE y.period_year + 1 IN (SELECT period_year FROM years)
)
SELECT *, entry_count >= 100 AND next_count = 0 AND NOT is_exempt AS has_vanished FROM compared
