-- needs: ownership_paths
SELECT DISTINCT company_id, path_text, partner_name, partner_doc, legal_name, depth
FROM ownership_paths
WHERE is_final AND depth > 1
