-- needs: owner_entries
WITH categories AS (SELECT spender_id, category_code, sum(net_amount) AS whole FROM expense_entries GROUP BY ALL)
SELECT
    spender_id,
    category_code,
    partner_name,
    partner_doc,
    count(DISTINCT root) AS root_count,
    count(*) AS entry_count,
    sum(net_amount) AS spend,
    sum(net_amount)::DOUBLE / nullif(whole, 0) AS category_share
FROM owner_entries JOIN categories USING (spender_id, category_code)
GROUP BY spender_id, category_code, partner_name, partner_doc, whole
HAVING root_count >= 2
