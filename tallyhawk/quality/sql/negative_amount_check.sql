-- needs: keyed_entries
SELECT entry_hash, spender_id, category_code, period, net_amount, file_year
FROM keyed_entries
WHERE is_forbidden_credit
