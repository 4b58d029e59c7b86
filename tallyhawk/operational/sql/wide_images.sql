-- Every stored row and change in the lake's columns, with its change_seq; null for a stored row.
SELECT
    entry_id, document_id, spender_id, spender_name, party, state_code, term,
    coalesce(vendor_doc, '') AS vendor_doc,
    coalesce(vendor_name, '') AS vendor_name,
    category_code, category_name, invoice_number, invoice_type, issued_at, gross_amount, disallowed_amount,
    net_amount, period_month, period_year, instalment, passenger, flight_leg, batch_number,
    reimbursement_number, refunded_on,
    coalesce(refund_amount, 0) AS refund_amount,
    ingested_at,
    change_seq
FROM (SELECT * FROM expense_entries UNION ALL BY NAME SELECT DISTINCT * FROM entry_changes)
JOIN spenders USING (spender_id)
JOIN category_rules USING (category_code)
LEFT JOIN payees USING (payee_id)
