-- needs: history_staging
WITH openings AS (
    SELECT *
    FROM history_staging
    WINDOW timeline AS (PARTITION BY registry_id ORDER BY event_at, term, event_position)
    QUALIFY party IS DISTINCT FROM lag(party) OVER timeline
        OR state_code IS DISTINCT FROM lag(state_code) OVER timeline
),
numbered AS (
    SELECT
        *,
        (row_number() OVER timeline)::INTEGER AS version_no,
        (count(*) OVER (PARTITION BY registry_id))::INTEGER AS version_count,
        lead(event_at, 1, TIMESTAMP '9999-12-31') OVER timeline AS valid_to
    FROM openings
    WINDOW timeline AS (PARTITION BY registry_id ORDER BY event_at, term, event_position)
)
SELECT
    *,
    md5('dep|' || registry_id || '|' || version_no) AS version_key,
    if(version_no = 1, TIMESTAMP '1900-01-01', event_at) AS valid_from
FROM numbered
