-- The rows and the spend of each metric view.
-- needs: spender_metrics, party_deviation, category_excess, vendor_pareto, metric_context
SELECT 'spender_metrics' AS view_name, count(*) AS row_count, sum(spend) AS spend_total FROM spender_metrics
UNION ALL SELECT 'party_deviation', count(*), sum(spend) FROM party_deviation
UNION ALL SELECT 'category_excess', count(*), sum(spend) FROM category_excess
UNION ALL SELECT 'vendor_pareto', count(*), sum(spend) FROM vendor_pareto
UNION ALL SELECT 'metric_context', count(*), NULL FROM metric_context
