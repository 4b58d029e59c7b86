-- needs: keyed_entries
WITH observed AS (
    SELECT category_code, period, sum(net_amount) AS paid FROM keyed_entries WHERE term = 57 AND is_closed GROUP BY ALL
),
grid AS (
    SELECT category_code, unnest((SELECT list(DISTINCT period) FROM observed)) AS period
    FROM (SELECT DISTINCT category_code FROM observed)
),
months AS (
    SELECT
        category_code,
        period,
        coalesce(paid, 0) AS spend,
        floor(median((paid * 100)::BIGINT) OVER (PARTITION BY category_code)) >= 300_000 * 100 AS is_large,
        count(*) OVER recent AS prior_rows,
        (floor(median((spend * 100)::BIGINT) OVER recent)::BIGINT * 0.01)::DECIMAL(38, 2) AS spend_median,
        EXISTS (
            FROM publication_breaks AS b WHERE b.category_code = grid.category_code AND break_start <= grid.period
        ) AS is_exempt
    FROM grid LEFT JOIN observed USING (category_code, period)
    WINDOW recent AS (PARTITION BY category_code ORDER BY period ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT *, is_large AND NOT is_exempt AND prior_rows >= 3 AND spend_median > 0 AND spend < spend_median * 0.25 AS is_drop
FROM months
