-- needs: monthly_deviation
SELECT DISTINCT spender_id, state_code, period, month_spend FROM monthly_deviation WHERE is_comparable
