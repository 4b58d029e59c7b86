-- needs: keyed_entries
WITH counted AS (
    SELECT *, count(vendor_name) OVER (PARTITION BY vendor_key, vendor_name) AS uses
    FROM keyed_entries
    WHERE vendor_key IS NOT NULL
)
SELECT
    vendor_key,
    md5(vendor_key) AS vendor_hash,
    vendor_doc,
    CASE coalesce(length(vendor_doc), 0)
        WHEN 0 THEN 'SEM DOCUMENTO' WHEN 14 THEN 'CNPJ' WHEN 11 THEN 'CPF' ELSE 'OUTRO'
    END AS doc_kind,
    first(vendor_name ORDER BY uses DESC, vendor_name) AS vendor_name,
    count(DISTINCT vendor_name) AS spelling_count,
    min(period) AS first_period,
    max(period) AS last_period
FROM counted
GROUP BY vendor_key, vendor_doc
