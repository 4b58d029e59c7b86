-- Each spender's latest valid decision, with their number of valid decisions.
SELECT *, count(*) OVER (PARTITION BY spender_id) AS decision_count
FROM audit_decisions SEMI JOIN alert_snapshots USING (data_as_of, spender_id)
WHERE verdict IN ('em_analise', 'sem_irregularidade', 'encaminhado')
QUALIFY row_number() OVER (PARTITION BY spender_id ORDER BY recorded_at DESC, decision_id DESC) = 1
