-- needs: live_changes
SELECT *, max(entry_id) OVER () AS final_cursor
FROM live_changes
WHERE coalesce(entry_id > (SELECT max(entry_id) FROM expense_entries), true)
