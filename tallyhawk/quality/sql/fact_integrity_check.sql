-- needs: attributed_entries
SELECT check_name, severity, entry_hash, spender_id, category_code, period, net_amount
FROM attributed_entries, LATERAL (
    VALUES
        ('missing_version', 'error', NOT is_office AND version_key IS NULL),
        ('missing_vendor', 'error', vendor_key IS NULL),
        ('unclassified_category', 'error', expense_group IS NULL),
        ('issue_outside_calendar', 'warn', year(issue_date) NOT BETWEEN 2022 AND 2026)
) AS checks (check_name, severity, fails)
WHERE fails
