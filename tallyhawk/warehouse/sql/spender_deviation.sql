-- needs: monthly_deviation
WITH months AS (
    SELECT DISTINCT spender_id, period, month_spend, peer_median, deviation, z_score
    FROM monthly_deviation
    WHERE is_comparable
)
SELECT
    spender_id,
    count(*) AS months_spent,
    count(*) FILTER (deviation > 0) AS months_above,
    sum(month_spend) AS spend,
    round((sum(month_spend) * 1000)::HUGEINT // count(*) * 0.001, 2)::DECIMAL(18, 2) AS mean_spend,
    round((sum(peer_median) * 1000)::HUGEINT // count(*) * 0.001, 2)::DECIMAL(18, 2) AS mean_median,
    sum(deviation) AS deviation_sum,
    (sum(deviation) * 100)::HUGEINT / nullif((sum(peer_median) * 100)::HUGEINT, 0) AS relative_deviation,
    round(sum((z_score * 1e6)::HUGEINT) * 10 // nullif(count(z_score), 0) * 0.0000001, 6)::DOUBLE AS mean_z,
    rank() OVER (ORDER BY sum(deviation) DESC) AS deviation_rank
FROM months
GROUP BY spender_id
