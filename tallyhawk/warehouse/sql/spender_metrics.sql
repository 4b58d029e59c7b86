-- needs: spender_deviation, party_trajectory, vendor_hhi
SELECT
    spender_id,
    spender_name,
    state_code,
    current_party,
    spender_name || ' (' || coalesce(current_party, '—') || '-' || state_code || ')' AS label,
    trajectory,
    has_changed,
    months_spent,
    months_above,
    d.spend,
    deviation_sum,
    relative_deviation,
    hhi,
    deviation_rank,
    deviation_rank <= 15 AS in_alert
FROM spender_deviation AS d
LEFT JOIN party_trajectory USING (spender_id)
LEFT JOIN vendor_hhi USING (spender_id)
