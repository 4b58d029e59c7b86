-- needs: spend_concentration
SELECT
    spender_id,
    state_code,
    category_code,
    sum(vendor_spend) AS spend,
    excess,
    category_share,
    rank() OVER (PARTITION BY spender_id ORDER BY excess DESC) AS excess_rank
FROM spend_concentration
GROUP BY spender_id, state_code, category_code, excess, category_share
