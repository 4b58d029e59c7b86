-- needs: ownership_paths
SELECT
    partner_name,
    partner_doc,
    count(DISTINCT company_id) AS company_count,
    string_agg(DISTINCT legal_name, ' | ' ORDER BY legal_name) AS company_names
FROM ownership_paths
WHERE is_final
GROUP BY partner_name, partner_doc
HAVING company_count > 1
