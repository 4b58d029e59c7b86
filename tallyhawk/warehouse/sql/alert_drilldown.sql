-- needs: spender_deviation, category_excess, vendor_pareto
WITH items AS (
    SELECT
        spender_id,
        'category' AS item_kind,
        row_number() OVER (PARTITION BY spender_id ORDER BY excess DESC, category_code, state_code) AS item_position,
        category_code::VARCHAR AS item_key,
        spend,
        excess,
        category_share AS item_share
    FROM category_excess
    UNION ALL
    SELECT spender_id, 'vendor', vendor_position, vendor_key, spend, NULL, running_share FROM vendor_pareto
)
SELECT spender_id, item_kind, item_position, deviation_rank, item_key, items.spend, excess, item_share
FROM items JOIN spender_deviation USING (spender_id)
WHERE deviation_rank <= 15 AND item_position <= 10
