SELECT
    row_number() OVER (ORDER BY sum(net_amount) DESC, party) AS top_position,
    party,
    count(*) AS entry_count,
    sum(net_amount) AS spend
FROM expense_entries
WHERE party <> ''
GROUP BY party
QUALIFY top_position <= 3
