-- needs: spender_dimension
SELECT
    spender_id,
    last(spender_name ORDER BY registry_id, version_no) AS spender_name,
    last(state_code ORDER BY registry_id, version_no) AS state_code,
    last(party ORDER BY registry_id, version_no) AS current_party,
    string_agg(party, ' → ' ORDER BY registry_id, version_no) AS trajectory,
    count(*) > 1 AS has_changed
FROM spender_dimension
WHERE NOT is_office AND valid_to > '2023-02-01 00:00:00'
GROUP BY spender_id
