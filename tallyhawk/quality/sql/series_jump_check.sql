-- needs: keyed_entries
WITH months AS (
    SELECT
        period,
        sum(if(category_code IN (SELECT category_code FROM publication_breaks), 0, net_amount)) AS spend,
        count(DISTINCT spender_id) AS spender_count
    FROM keyed_entries
    WHERE term = 57 AND NOT is_office AND is_closed
    GROUP BY period
)
SELECT
    *,
    count(*) OVER recent AS prior_rows,
    (floor(median((spend * 100)::BIGINT) OVER recent)::BIGINT * 0.01)::DECIMAL(38, 2) AS spend_median,
    median(spender_count) OVER recent AS spender_median,
    (spend * 100)::BIGINT / nullif((spend_median * 100)::BIGINT, 0) AS spend_ratio,
    spender_count / spender_median AS spender_ratio,
    coalesce(
        prior_rows >= 3 AND (spend_ratio NOT BETWEEN 0.6 AND 1.7 OR spender_ratio NOT BETWEEN 0.6 AND 1.7), false
    ) AS is_jump
FROM months
WINDOW recent AS (ORDER BY period ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
