WITH counted (table_name, constraint_name, violations) AS (
    SELECT 'spenders', 'unique_spender_id', count(*)
    FROM (FROM spenders QUALIFY count(*) OVER (PARTITION BY spender_id) > 1)
    UNION ALL SELECT 'payees', 'unique_payee_id', count(*)
    FROM (FROM payees QUALIFY count(*) OVER (PARTITION BY payee_id) > 1)
    UNION ALL SELECT 'payees', 'unique_vendor_doc_vendor_name', count(*)
    FROM (FROM payees QUALIFY count(*) OVER (PARTITION BY vendor_doc, vendor_name) > 1)
    UNION ALL SELECT 'expense_entries', 'unique_entry_id', count(*)
    FROM (FROM expense_entries QUALIFY count(*) OVER (PARTITION BY entry_id) > 1)
    UNION ALL SELECT 'expense_entries', 'known_spender_id', count(spender_id)
    FROM expense_entries ANTI JOIN spenders USING (spender_id)
    UNION ALL SELECT 'expense_entries', 'known_payee_id', count(payee_id)
    FROM expense_entries ANTI JOIN payees USING (payee_id)
    UNION ALL SELECT 'expense_entries', 'known_category_code', count(category_code)
    FROM expense_entries ANTI JOIN category_rules USING (category_code)
    UNION ALL SELECT 'expense_entries', 'valid_month', count(*)
    FROM expense_entries WHERE period_month NOT BETWEEN 1 AND 12
    UNION ALL SELECT 'expense_entries', 'valid_year', count(*)
    FROM expense_entries WHERE period_year < 2000
    UNION ALL SELECT 'audit_decisions', 'known_verdict', count(*)
    FROM audit_decisions WHERE verdict NOT IN ('em_analise', 'sem_irregularidade', 'encaminhado')
)
SELECT *, violations = 0 AS passed FROM counted
