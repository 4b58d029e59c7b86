WITH RECURSIVE partners AS (SELECT DISTINCT *, coalesce(share_pct, 0) / 100 AS part FROM company_partners),
links AS (
    SELECT company_id, [company_id] AS walk, partner_type, partner_doc, partner_name, part
    FROM companies JOIN partners USING (company_id)
    UNION ALL
    SELECT l.company_id, list_append(walk, p.company_id), p.partner_type, p.partner_doc, p.partner_name, l.part * p.part
    FROM links AS l JOIN partners AS p ON p.company_id = l.partner_doc
    WHERE l.partner_type = 'PESSOA_JURIDICA' AND len(walk) < 5 AND NOT list_contains(walk, p.company_id)
)
SELECT
    company_id,
    partner_name,
    partner_doc,
    sum(part) AS effective_share,
    count(*) AS walk_count,
    min(len(walk))::INTEGER AS min_depth
FROM links
WHERE partner_type = 'PESSOA_FISICA'
GROUP BY ALL
