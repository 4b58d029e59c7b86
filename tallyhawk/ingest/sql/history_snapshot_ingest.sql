-- needs: read_lines, history_elements
WITH wanted AS (
    SELECT DISTINCT read_registry_id AS registry_id FROM read_lines WHERE read_registry_id IS NOT NULL
)
SELECT
    *,
    (SELECT max(run_at) FROM history_responses) AS extracted_at,
    (SELECT 100 * count(*) FROM wanted ANTI JOIN latest_histories USING (registry_id))
        <= (SELECT count(*) FROM wanted) AS within_budget
FROM history_elements SEMI JOIN wanted USING (registry_id)
