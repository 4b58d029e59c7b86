-- needs: metric_totals
WITH figures (check_name, wanted, found, gap) AS (
    SELECT view_name, (SELECT sum(net_amount) FROM keyed_entries WHERE is_ranked)::DECIMAL(38, 4),
        spend_total::DECIMAL(38, 4), 0.01
    FROM metric_totals
    WHERE view_name <> 'metric_context'
    UNION ALL
    SELECT 'deviation', (SELECT sum(deviation_sum) FROM spender_metrics)::DECIMAL(38, 4), sum(deviation_sum), 1
    FROM party_deviation
    UNION ALL
    SELECT 'misattribution', sum(abs(spend_error)) * 0.50,
        (SELECT misattributed_spend FROM metric_context)::DECIMAL(38, 4), 0.01
    FROM party_misattribution
    UNION ALL
    SELECT 'context_rows', 1, count(*), 0 FROM metric_context
)
SELECT
    check_name,
    coalesce(wanted, 0) AS expected,
    coalesce(found, 0) AS actual,
    gap::DECIMAL(5, 2) AS allowed_gap,
    abs(actual - expected) <= gap AS passed
FROM figures
