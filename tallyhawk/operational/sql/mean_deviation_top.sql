-- needs: monthly_rollup
WITH months AS (
    SELECT spender_id, (spend * count(*) OVER cell - sum(spend) OVER cell)::DOUBLE / count(*) OVER cell AS deviation
    FROM monthly_rollup
    WHERE term = 57 AND state_code IS NOT NULL
    WINDOW cell AS (PARTITION BY state_code, period_year, period_month)
)
SELECT
    spender_id,
    row_number() OVER (ORDER BY round(fsum(deviation), 7) DESC, spender_id) AS top_position,
    fsum(deviation) AS deviation_sum,
    count(*) FILTER (deviation > 0) AS months_above
FROM months
GROUP BY spender_id
QUALIFY top_position <= 15
