-- needs: latest_decisions
SELECT
    spender_id,
    row_number() OVER (ORDER BY deviation_rank, spender_id) AS queue_position,
    deviation_rank, spender_name, current_party, state_code, deviation_sum, relative_deviation, months_above,
    months_spent, window_start, window_end, s.data_as_of,
    coalesce(verdict, 'pendente') AS verdict,
    note, recorded_by, recorded_at
FROM alert_snapshots AS s LEFT JOIN latest_decisions USING (spender_id)
WHERE s.data_as_of = (SELECT max(data_as_of) FROM alert_snapshots)
