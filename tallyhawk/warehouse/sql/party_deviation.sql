-- needs: monthly_deviation
WITH parties AS (
    SELECT
        party,
        count(DISTINCT spender_id) AS spender_count,
        count(DISTINCT (spender_id, period)) AS spender_months,
        sum(version_spend) AS spend,
        sum(allocated_deviation) AS deviation_sum,
        (deviation_sum * 10_000)::HUGEINT / (spender_months * 10_000) AS mean_deviation,
        spender_count >= 5 AS is_ranked
    FROM monthly_deviation
    WHERE is_comparable
    GROUP BY party
)
SELECT *, if(is_ranked, rank() OVER (PARTITION BY is_ranked ORDER BY mean_deviation DESC), NULL) AS party_rank
FROM parties
