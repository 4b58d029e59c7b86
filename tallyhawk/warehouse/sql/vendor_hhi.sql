-- needs: keyed_entries
WITH vendors AS (
    SELECT spender_id, sum(net_amount) AS paid, (paid * 100)::HUGEINT AS cents
    FROM keyed_entries
    WHERE is_ranked
    GROUP BY spender_id, vendor_key
)
SELECT
    spender_id,
    count(*) AS vendor_count,
    sum(paid) AS spend,
    round(sum(cents * cents) * 10_000_000 // nullif(sum(cents) * sum(cents), 0) * 0.0000001, 6)::DOUBLE AS hhi
FROM vendors
GROUP BY spender_id
