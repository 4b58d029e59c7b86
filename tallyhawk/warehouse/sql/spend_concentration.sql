-- needs: attributed_entries, vendor_dimension
WITH vendors AS (
    SELECT
        spender_id,
        state_at_spend AS state_code,
        category_code,
        vendor_key,
        count(*) AS entry_count,
        sum(net_amount) AS vendor_spend,
        sum(sum(net_amount)) OVER (PARTITION BY spender_id, state_at_spend, category_code) AS category_spend,
        sum(sum(net_amount)) OVER (PARTITION BY spender_id) AS spender_spend
    FROM attributed_entries
    WHERE is_ranked AND version_key IS NOT NULL
    GROUP BY spender_id, state_at_spend, category_code, vendor_key
),
medians AS (
    SELECT state_code, category_code, floor(median((coalesce(category_spend, 0) * 100)::BIGINT))::BIGINT AS cents
    FROM (SELECT DISTINCT state_code, spender_id FROM vendors)
    JOIN (SELECT DISTINCT state_code, category_code FROM vendors) USING (state_code)
    LEFT JOIN (SELECT DISTINCT state_code, spender_id, category_code, category_spend FROM vendors)
        USING (state_code, spender_id, category_code)
    GROUP BY ALL
)
SELECT
    spender_id,
    state_code,
    category_code,
    vendor_key,
    vendor_name,
    entry_count,
    vendor_spend,
    category_spend,
    spender_spend,
    vendor_spend::DOUBLE / nullif(category_spend, 0) AS vendor_in_category,
    vendor_spend::DOUBLE / nullif(spender_spend, 0) AS vendor_in_spender,
    category_spend::DOUBLE / nullif(spender_spend, 0) AS category_share,
    category_spend - cents * 0.01 AS excess
FROM vendors
JOIN medians USING (state_code, category_code)
JOIN vendor_dimension USING (vendor_key)
