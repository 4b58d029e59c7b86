-- needs: read_lines
SELECT
    entry_hash,
    read_spender_id AS spender_id,
    read_registry_id AS registry_id,
    read_registry_id IS NULL AS is_office,
    clean_spender_name AS spender_name,
    clean_party AS party,
    nullif(clean_state_code, 'NA') AS state_code,
    read_term AS term,
    read_category_code AS category_code,
    clean_category_name AS category_name,
    nullif(read_spec_code, 0) AS spec_code,
    clean_spec_name AS spec_name,
    clean_vendor_name AS vendor_name,
    nullif(regexp_replace(vendor_doc, '[^0-9]', '', 'g'), '') AS vendor_doc,
    nullif(read_document_id, 0) AS document_id,
    clean_invoice_number AS invoice_number,
    read_invoice_type AS invoice_type,
    read_issued_at::DATE AS issue_date,
    read_gross_amount AS gross_amount,
    coalesce(read_disallowed_amount, 0) AS disallowed_amount,
    read_net_amount AS net_amount,
    read_refund_amount AS refund_amount,
    read_refunded_at::DATE AS refund_date,
    make_date(read_period_year, read_period_month, 1) AS period,
    nullif(read_instalment, 0) AS instalment,
    clean_flight_leg AS flight_leg,
    clean_document_url AS document_url,
    file_year,
    loaded_at
FROM read_lines
WHERE is_entry
