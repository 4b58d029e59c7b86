-- needs: comparable_peers
SELECT
    state_code,
    period,
    count(*) AS peers,
    sum(month_spend)::DOUBLE / count(*) AS mean,
    median((month_spend * 100)::BIGINT) / 100 AS middle,
    sum(month_spend) * 200 > (2 * median((month_spend * 100)::BIGINT))::HUGEINT * count(*) AS is_mean_above,
    min(month_spend) AS min_spend,
    max(month_spend) AS max_spend
FROM comparable_peers
GROUP BY ALL
