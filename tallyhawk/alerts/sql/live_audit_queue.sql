-- needs: spender_metrics, latest_decisions
SELECT
    spender_id, spender_name, current_party, state_code, deviation_rank, deviation_sum, relative_deviation,
    months_above, months_spent,
    coalesce(verdict, 'pendente') AS verdict,
    note, recorded_by, recorded_at
FROM spender_metrics LEFT JOIN latest_decisions USING (spender_id)
WHERE in_alert
