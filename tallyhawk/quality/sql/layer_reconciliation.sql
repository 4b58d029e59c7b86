-- needs: star_schema_build, monthly_deviation
WITH figures (check_name, upstream, downstream) AS (
    SELECT 'row_count', (SELECT count(*) FROM ledger_raw), count(*) FROM star_schema_build
    UNION ALL
    SELECT 'distinct_keys', count(*), count(DISTINCT entry_hash) FROM star_schema_build
    UNION ALL
    SELECT 'net_total', (SELECT sum(read_net_amount) FROM read_lines), sum(net_amount) FROM star_schema_build
    UNION ALL
    SELECT 'monthly_spend', sum(net_amount), (SELECT sum(version_spend) FROM monthly_deviation)
    FROM star_schema_build
    WHERE is_target_term AND NOT is_office
)
SELECT check_name, coalesce(upstream, 0) AS expected, coalesce(downstream, 0) AS actual, expected = actual AS passed
FROM figures
