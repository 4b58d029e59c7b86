-- The entries with their keys, flags and category rule.
-- needs: ledger_staging, calendar_dimension
SELECT
    e.*,
    coalesce(vendor_doc, 'SEM-DOC:' || upper(vendor_name)) AS vendor_key,
    coalesce(issue_date, e.period) AS reference_date,
    coalesce(c.is_closed, false) AS is_closed,
    coalesce(c.is_comparable, false) AS is_comparable,
    coalesce(c.is_comparable AND term = 57 AND NOT is_office, false) AS is_ranked,
    expense_group,
    net_amount < 0 AND allows_negative IS NOT TRUE AS is_forbidden_credit,
    coalesce(abs(gross_amount - disallowed_amount - net_amount) > 0.01, false)
        AND NOT (net_amount < 0 AND allows_negative IS TRUE) AS is_inconsistent
FROM ledger_staging AS e
LEFT JOIN calendar_dimension AS c ON c.calendar_day = e.period
LEFT JOIN category_rules USING (category_code)
