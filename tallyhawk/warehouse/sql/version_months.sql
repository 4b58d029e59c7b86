-- needs: attributed_entries
SELECT
    spender_id,
    version_key,
    period,
    party_at_spend AS party,
    state_at_spend AS state_code,
    is_closed,
    is_comparable,
    count(*) AS entry_count,
    sum(net_amount) AS version_spend,
    sum(sum(net_amount)) OVER (PARTITION BY spender_id, period) AS month_spend,
    count(*) OVER (PARTITION BY spender_id, period) AS month_versions
FROM attributed_entries
WHERE term = 57 AND version_key IS NOT NULL
GROUP BY spender_id, version_key, period, party_at_spend, state_at_spend, is_closed, is_comparable
