-- Quotients are rounded exactly: whole-number division keeps one extra place, which is then rounded off.
-- needs: version_months, peer_baseline
SELECT
    m.* EXCLUDE (month_versions),
    peer_median,
    peer_count,
    month_spend - peer_median AS deviation,
    round(
        (deviation * 100)::HUGEINT * 100_000_000_000 // nullif((peer_mad * 100)::HUGEINT * 14826, 0) * 0.0000001, 6
    )::DOUBLE AS z_score,
    round(
        CASE
            WHEN month_spend = 0 THEN (deviation * 100_000)::HUGEINT // month_versions
            ELSE (deviation * 100_000)::HUGEINT * (version_spend * 100)::HUGEINT // (month_spend * 100)::HUGEINT
        END * 0.00001,
        4
    )::DECIMAL(18, 4) AS allocated_deviation
FROM version_months AS m JOIN peer_baseline USING (state_code, period)
