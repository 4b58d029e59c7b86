SELECT
    (SELECT count(*) FROM spenders) AS spender_count,
    (SELECT count(*) FROM payees) AS payee_count,
    (SELECT count(*) FROM category_rules) AS category_count,
    count(*) AS entry_count,
    sum(net_amount) AS spend
FROM expense_entries
