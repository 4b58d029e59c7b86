SELECT
    row_number() OVER (ORDER BY sum(net_amount) DESC, spender_name, party, state_code) AS top_position,
    spender_name,
    party,
    state_code,
    count(*) AS entry_count,
    round((sum(net_amount) * 1000)::HUGEINT // count(*) * 0.001, 2)::DECIMAL(18, 2) AS mean_ticket,
    sum(net_amount) AS spend
FROM expense_entries JOIN spenders USING (spender_id)
GROUP BY spender_name, party, state_code
QUALIFY top_position <= 5
