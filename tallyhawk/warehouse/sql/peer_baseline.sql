-- needs: version_months
WITH peers AS (
    SELECT DISTINCT spender_id, state_code, period, (month_spend * 100)::BIGINT AS cents
    FROM version_months
    WHERE state_code IS NOT NULL
),
centred AS (
    SELECT *, floor(median(cents) OVER (PARTITION BY state_code, period))::BIGINT AS middle FROM peers
)
SELECT
    state_code,
    period,
    count(*) AS peer_count,
    (middle * 0.01)::DECIMAL(18, 2) AS peer_median,
    (floor(median(abs(cents - middle)))::BIGINT * 0.01)::DECIMAL(18, 2) AS peer_mad
FROM centred
GROUP BY state_code, period, middle
