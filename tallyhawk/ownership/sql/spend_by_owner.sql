-- needs: owner_entries
SELECT partner_name, partner_doc, count(*) AS entry_count, sum(net_amount) AS spend FROM owner_entries GROUP BY ALL
