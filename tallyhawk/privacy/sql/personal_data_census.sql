-- needs: vendor_dimension
SELECT doc_kind, count(*) AS vendor_count, count(*) FILTER (regexp_matches(vendor_name, '[0-9]{11}')) AS names_with_id
FROM vendor_dimension
GROUP BY doc_kind
