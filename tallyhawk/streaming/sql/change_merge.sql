SELECT
    * EXCLUDE (changed_at),
    CASE
        WHEN entry_id NOT IN (SELECT entry_id FROM expense_entries) THEN 'inserted'
        WHEN change_seq IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS change_kind
FROM (SELECT * FROM expense_entries UNION ALL BY NAME SELECT * FROM entry_changes)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY change_seq DESC NULLS LAST) = 1
