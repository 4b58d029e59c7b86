-- needs: live_changes, lake_full_reload
SELECT
    entry_id,
    lake.net_amount AS old_net_amount,
    lake.period_year AS old_period_year,
    live.net_amount,
    live.period_year,
    live.period_month,
    live.spender_name,
    live.category_name,
    live.vendor_name
FROM lake_full_reload AS lake JOIN live_changes AS live USING (entry_id)
