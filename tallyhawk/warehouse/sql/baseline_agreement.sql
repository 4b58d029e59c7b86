-- needs: baseline_comparison
SELECT
    count(*) AS cell_count,
    count(*) FILTER (is_mean_above) AS cells_mean_above,
    sum(mean * peers) / sum(peers) AS weighted_mean,
    sum(middle * peers) / sum(peers) AS weighted_median,
    (SELECT count(*) FROM baseline_comparison) AS spender_count,
    (SELECT count(*) FROM baseline_comparison WHERE mean_rank <= 15 AND median_rank <= 15) AS top_overlap,
    (SELECT nullif(corr(mean_rank, median_rank), 'NaN') FROM baseline_comparison) AS rank_correlation
FROM cell_baselines
