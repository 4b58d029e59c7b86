-- needs: read_lines
SELECT
    entry_hash,
    file_year,
    field_name,
    CASE
        WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'blank'
        WHEN is_readable THEN 'out_of_range'
        ELSE 'unreadable'
    END AS reason,
    raw_value
FROM read_lines, LATERAL (
    VALUES
        ('spender_id', spender_id, read_spender_id IS NOT NULL, true),
        ('category_code', category_code, read_category_code IS NOT NULL, true),
        ('net_amount', net_amount, read_net_amount IS NOT NULL, true),
        ('period_month', period_month, read_period_month IS NOT NULL, read_period_month BETWEEN 1 AND 12),
        ('period_year', period_year, read_period_year IS NOT NULL, read_period_year BETWEEN 2000 AND 2099)
) AS fields (field_name, raw_value, is_readable, is_in_range)
WHERE NOT (is_readable AND is_in_range)
