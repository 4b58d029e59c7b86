-- needs: ledger_staging, member_versions
SELECT
    version_key,
    spender_id,
    registry_id,
    version_no,
    spender_name,
    party,
    state_code,
    false AS is_office,
    event_at AS started_at,
    note AS opening_note,
    valid_from::VARCHAR AS valid_from,
    valid_to::VARCHAR AS valid_to,
    version_no = version_count AS is_current,
    version_count
FROM member_versions
JOIN (SELECT registry_id, min(spender_id) AS spender_id FROM ledger_staging GROUP BY ALL) USING (registry_id)
UNION ALL BY NAME
SELECT
    md5('lid|' || spender_id) AS version_key,
    spender_id,
    1 AS version_no,
    min(spender_name) AS spender_name,
    true AS is_office,
    '1900-01-01 00:00:00' AS valid_from,
    '9999-12-31 00:00:00' AS valid_to,
    true AS is_current,
    1 AS version_count
FROM ledger_staging
WHERE registry_id IS NULL
GROUP BY spender_id
