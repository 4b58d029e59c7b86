-- needs: spend_concentration
SELECT
    spender_id,
    state_code,
    category_code,
    md5(vendor_key) AS vendor_hash,
    regexp_full_match(vendor_key, '[0-9]{11}') AS doc_exposed,
    coalesce(regexp_matches(vendor_name, '[0-9]{11}'), false) AS name_exposed
FROM spend_concentration
WHERE doc_exposed OR name_exposed
