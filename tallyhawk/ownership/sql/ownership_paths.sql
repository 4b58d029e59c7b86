WITH RECURSIVE links AS (
    SELECT c.company_id, legal_name, [c.company_id] AS walk, p.* EXCLUDE (company_id)
    FROM companies AS c JOIN company_partners AS p USING (company_id)
    UNION ALL
    SELECT l.company_id, legal_name, list_append(walk, p.company_id), p.* EXCLUDE (company_id)
    FROM links AS l JOIN company_partners AS p ON p.company_id = l.partner_doc
    WHERE l.partner_type = 'PESSOA_JURIDICA' AND len(walk) < 5 AND NOT list_contains(walk, p.company_id)
)
SELECT
    company_id,
    legal_name,
    len(walk)::INTEGER AS depth,
    array_to_string(list_append(walk, partner_name), ' -> ') AS path_text,
    partner_type,
    partner_doc,
    partner_name,
    partner_role,
    share_pct,
    partner_type = 'PESSOA_FISICA' AS is_final
FROM links
WHERE partner_type IN ('PESSOA_FISICA', 'PESSOA_JURIDICA')
