-- The entries with the version that was valid at midnight of their date.
-- needs: keyed_entries, member_versions
SELECT e.*, v.version_key, v.party AS party_at_spend, v.state_code AS state_at_spend
FROM keyed_entries AS e
LEFT JOIN member_versions AS v
    ON v.registry_id = e.registry_id AND e.reference_date >= v.valid_from AND e.reference_date < v.valid_to
