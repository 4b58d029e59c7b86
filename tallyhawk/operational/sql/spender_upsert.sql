-- needs: read_lines
WITH per_file AS (
    SELECT
        read_spender_id AS spender_id,
        file_year,
        coalesce(min(clean_spender_name), 'PARLAMENTAR NÃO IDENTIFICADO') AS spender_name,
        min(clean_person_id) AS person_id,
        min(clean_registry_id) AS registry_id,
        min(clean_card_number) AS card_number
    FROM read_lines
    WHERE read_spender_id IS NOT NULL
    GROUP BY read_spender_id, file_year
),
newest AS (
    SELECT spender_id, arg_max(COLUMNS(* EXCLUDE (spender_id, file_year)), file_year) FROM per_file GROUP BY spender_id
),
merged AS (
    SELECT
        spender_id,
        coalesce(n.spender_name, s.spender_name) AS spender_name,
        coalesce(n.person_id, s.person_id) AS person_id,
        coalesce(n.registry_id, s.registry_id) AS registry_id,
        coalesce(n.card_number, s.card_number) AS card_number
    FROM spenders AS s FULL JOIN newest AS n USING (spender_id)
),
unchanged AS (SELECT * FROM merged INTERSECT SELECT * EXCLUDE (created_at) FROM spenders)
SELECT
    *,
    CASE
        WHEN spender_id NOT IN (SELECT spender_id FROM spenders) THEN 'inserted'
        WHEN spender_id IN (SELECT spender_id FROM unchanged) THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM merged
