-- needs: cell_baselines
WITH parties AS (
    SELECT
        party,
        count(DISTINCT spender_id) AS spender_count,
        count(DISTINCT (spender_id, period)) AS spender_months,
        fsum(coalesce((month_spend - mean) * version_spend / nullif(month_spend, 0), 0))
            / spender_months AS mean_deviation,
        fsum(coalesce((month_spend - middle) * version_spend / nullif(month_spend, 0), 0))
            / spender_months AS median_deviation
    FROM monthly_deviation JOIN cell_baselines USING (state_code, period)
    GROUP BY party
    HAVING spender_count >= 5
)
SELECT
    *,
    rank() OVER (ORDER BY round(mean_deviation, 7) DESC) AS mean_rank,
    rank() OVER (ORDER BY round(median_deviation, 7) DESC) AS median_rank
FROM parties
