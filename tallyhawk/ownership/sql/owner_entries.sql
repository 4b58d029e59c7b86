-- Each entry once for every final owner that it reaches.
-- needs: ownership_paths
WITH paid AS (
    SELECT *, regexp_replace(vendor_doc, '[^0-9]', '', 'g') AS doc FROM expense_entries JOIN payees USING (payee_id)
)
SELECT DISTINCT entry_id, spender_id, category_code, net_amount, left(doc, 8) AS root, partner_name, partner_doc
FROM paid JOIN ownership_paths ON left(company_id, 8) = left(doc, 8)
WHERE is_final AND length(doc) = 14
