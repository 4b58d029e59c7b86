-- needs: spender_metrics, metric_context
WITH alerts AS (
    SELECT
        (SELECT data_as_of FROM metric_context) AS data_as_of,
        spender_id,
        spender_name,
        current_party,
        state_code,
        deviation_rank::INTEGER AS deviation_rank,
        deviation_sum::DECIMAL(18, 2) AS deviation_sum,
        relative_deviation::VARCHAR::DECIMAL(18, 4) AS relative_deviation,
        months_above::INTEGER AS months_above,
        months_spent::INTEGER AS months_spent,
        (SELECT window_start FROM metric_context) AS window_start,
        (SELECT window_end FROM metric_context) AS window_end,
        $now AS published_at
    FROM spender_metrics
    WHERE in_alert
)
SELECT *, true AS is_new FROM alerts ANTI JOIN alert_snapshots USING (data_as_of, spender_id)
UNION ALL
SELECT *, false FROM alert_snapshots
