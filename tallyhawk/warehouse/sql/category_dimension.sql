-- needs: ledger_staging
WITH spellings AS (
    SELECT category_code, category_name AS spelling, count(category_name) AS uses FROM ledger_staging GROUP BY ALL
)
SELECT
    category_code,
    first(spelling ORDER BY uses DESC, spelling) AS category_name,
    expense_group,
    coalesce(allows_negative, false) AS allows_negative,
    negative_reason
FROM spellings LEFT JOIN category_rules USING (category_code)
GROUP BY ALL
