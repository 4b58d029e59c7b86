SELECT
    row_number() OVER (ORDER BY sum(net_amount) DESC, category_name) AS top_position,
    category_name,
    count(*) AS entry_count,
    sum(net_amount) AS spend
FROM expense_entries JOIN category_rules USING (category_code)
GROUP BY category_name
QUALIFY top_position <= 3
