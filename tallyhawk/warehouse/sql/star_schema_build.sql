-- needs: attributed_entries
SELECT
    entry_hash,
    if(is_office, md5('lid|' || spender_id), version_key) AS version_key,
    md5(vendor_key) AS vendor_hash,
    spender_id,
    category_code,
    period,
    reference_date,
    party_at_spend,
    party AS published_party,
    net_amount,
    is_office,
    coalesce(term = 57, false) AS is_target_term,
    is_closed,
    is_comparable,
    net_amount < 0 AS is_credit,
    is_inconsistent
FROM attributed_entries
