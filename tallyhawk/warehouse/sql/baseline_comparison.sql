-- needs: cell_baselines
WITH sums AS (
    SELECT spender_id, fsum(month_spend - mean) AS mean_deviation, fsum(month_spend - middle) AS median_deviation
    FROM comparable_peers JOIN cell_baselines USING (state_code, period)
    GROUP BY spender_id
)
SELECT
    *,
    rank() OVER (ORDER BY round(mean_deviation, 7) DESC) AS mean_rank,
    rank() OVER (ORDER BY round(median_deviation, 3) DESC) AS median_rank,
    mean_rank - median_rank AS rank_gain,
    mean_rank <= 15 AND median_rank > 15 AS leaves_top
FROM sums
