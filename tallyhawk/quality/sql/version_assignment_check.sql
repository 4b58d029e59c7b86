-- needs: attributed_entries, spender_dimension
SELECT
    entry_hash,
    spender_id,
    reference_date,
    d.version_key AS expected_key,
    d.party AS expected_party,
    e.version_key AS assigned_key,
    e.party_at_spend AS assigned_party
FROM attributed_entries AS e JOIN spender_dimension AS d USING (spender_id)
WHERE NOT e.is_office AND NOT d.is_office
    AND reference_date >= valid_from::TIMESTAMP AND reference_date < valid_to::TIMESTAMP
    AND d.version_key IS DISTINCT FROM e.version_key
