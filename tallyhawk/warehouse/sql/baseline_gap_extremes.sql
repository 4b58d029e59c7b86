-- needs: cell_baselines
WITH states AS (
    SELECT
        state_code,
        avg(mean / nullif(middle, 0) - 1) AS gap,
        ((2 * sum(peers) + count(*)) // (2 * count(*)))::BIGINT AS avg_peers,
        avg(mean) AS avg_mean,
        avg(middle) AS avg_median,
        min(min_spend) AS min_spend,
        max(max_spend) AS max_spend
    FROM cell_baselines
    GROUP BY state_code
    HAVING gap IS NOT NULL
),
sides AS (
    SELECT 'high' AS side, row_number() OVER (ORDER BY round(gap, 12) DESC, state_code) AS side_position, *
    FROM states
    UNION ALL
    SELECT 'low', row_number() OVER (ORDER BY round(gap, 12), state_code), * FROM states
)
SELECT * FROM sides WHERE side_position <= 3
