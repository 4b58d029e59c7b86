-- needs: party_deviation, party_trajectory
WITH overwritten AS (
    SELECT current_party AS party, sum(version_spend) AS spend, sum(allocated_deviation) AS deviation_sum
    FROM monthly_deviation JOIN party_trajectory USING (spender_id)
    WHERE is_comparable
    GROUP BY current_party
),
sides AS (
    SELECT
        party,
        coalesce(own.spend, 0) AS spend,
        coalesce(own.deviation_sum, 0) AS deviation_sum,
        coalesce(overwritten.spend, 0) AS overwritten_spend,
        coalesce(overwritten.deviation_sum, 0) AS overwritten_deviation
    FROM party_deviation AS own FULL JOIN overwritten USING (party)
)
SELECT
    *,
    overwritten_spend - spend AS spend_error,
    row_number() OVER (ORDER BY abs(spend_error) DESC, party) AS error_position
FROM sides
