-- needs: monthly_deviation
SELECT
    spender_id,
    period,
    sum(allocated_deviation) AS allocated_sum,
    min(deviation) AS min_deviation,
    max(deviation) AS max_deviation,
    abs(allocated_sum - min_deviation) <= 0.01 AND abs(allocated_sum - max_deviation) <= 0.01 AS passed
FROM monthly_deviation
GROUP BY spender_id, period
HAVING count(*) > 1 OR NOT passed
