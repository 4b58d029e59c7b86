SELECT
    decision_id,
    spender_id,
    data_as_of,
    verdict,
    note,
    CASE
        WHEN verdict NOT IN ('em_analise', 'sem_irregularidade', 'encaminhado') THEN 'bad_verdict'
        WHEN published_at IS NULL THEN 'unknown_alert'
        ELSE 'recorded'
    END AS outcome,
    if(outcome = 'recorded', 'audit_desk', NULL) AS recorded_by,
    if(outcome = 'recorded', $now, NULL) AS recorded_at
FROM audit_decisions LEFT JOIN alert_snapshots USING (data_as_of, spender_id)
