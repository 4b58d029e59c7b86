-- needs: attributed_entries
SELECT entry_hash, spender_id, period, net_amount, party AS published_party, party_at_spend
FROM attributed_entries
WHERE version_key IS NOT NULL AND party IS DISTINCT FROM party_at_spend
