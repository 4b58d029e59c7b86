-- needs: read_lines
WITH typed AS (
    SELECT
        read_spender_id AS spender_id,
        read_category_code AS category_code,
        coalesce(read_spec_code, 0) AS spec_code,
        coalesce(clean_spec_name, 'Não especificado') AS spec_name,
        clean_vendor_doc AS vendor_doc,
        coalesce(clean_vendor_name, 'FORNECEDOR NÃO INFORMADO') AS vendor_name,
        clean_party AS party,
        clean_state_code AS state_code,
        if(clean_term IS NULL, 57, read_term) AS term,
        read_document_id AS document_id,
        read_issued_at AS issued_at,
        if(clean_gross_amount IS NULL, 0, read_gross_amount)::DECIMAL(12, 2) AS gross_amount,
        if(clean_disallowed_amount IS NULL, 0, read_disallowed_amount)::DECIMAL(12, 2) AS disallowed_amount,
        if(clean_net_amount IS NULL, 0, read_net_amount)::DECIMAL(12, 2) AS net_amount,
        try_cast(if(clean_period_year IS NULL, 2023, read_period_year) AS INTEGER) AS period_year,
        try_cast(if(clean_period_month IS NULL, 1, read_period_month) AS INTEGER) AS period_month,
        if(clean_instalment IS NULL, 0, read_instalment) AS instalment
    FROM read_lines
)
SELECT *
FROM typed
WHERE COLUMNS(['spender_id', 'category_code', 'term', 'gross_amount', 'net_amount']) IS NOT NULL
    AND period_month BETWEEN 1 AND 12
    AND period_year BETWEEN 2000 AND 2099
