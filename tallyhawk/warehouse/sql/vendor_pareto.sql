-- needs: spend_concentration
WITH vendors AS (
    SELECT
        spender_id,
        vendor_key,
        vendor_name,
        sum(vendor_spend) AS spend,
        sum(entry_count)::BIGINT AS entry_count,
        nullif(spender_spend, 0)::DOUBLE AS whole
    FROM spend_concentration
    GROUP BY ALL
)
SELECT
    * EXCLUDE (whole),
    row_number() OVER largest_first AS vendor_position,
    spend / whole AS spend_share,
    sum(spend) OVER largest_first / whole AS running_share
FROM vendors
WINDOW largest_first AS (PARTITION BY spender_id ORDER BY spend DESC, md5(vendor_key))
