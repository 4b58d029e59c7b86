-- needs: operational_load, ownership_paths
WITH lake AS (
    SELECT regexp_replace(vendor_doc, '[^0-9]', '', 'g') AS doc
    FROM operational_load
    WHERE period_year BETWEEN 2023 AND 2026
)
SELECT
    count(*) AS entry_count,
    sum(net_amount) AS net_total,
    count(DISTINCT spender_id) AS spender_count,
    count(DISTINCT category_code) AS category_count,
    count(DISTINCT (vendor_doc, vendor_name)) AS payee_count,
    count(DISTINCT (spender_id, state_code, period_year, period_month, term)) AS rollup_rows,
    (SELECT count(*) FROM lake) AS lake_rows,
    (SELECT count(*) FROM ownership_paths) AS path_rows,
    (
        SELECT count(DISTINCT (partner_name, partner_doc))
        FROM ownership_paths
        WHERE is_final AND left(company_id, 8) IN (SELECT left(doc, 8) FROM lake WHERE length(doc) = 14)
    ) AS paid_owners
FROM operational_load
