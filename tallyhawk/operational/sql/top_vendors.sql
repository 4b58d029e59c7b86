SELECT
    row_number() OVER (ORDER BY sum(net_amount) DESC, vendor_name) AS top_position,
    vendor_name,
    count(*) AS entry_count,
    sum(net_amount) AS spend
FROM expense_entries JOIN payees USING (payee_id)
GROUP BY vendor_name
QUALIFY top_position <= 3
