-- Each registry id's good response with the greatest response_id.
WITH parsed AS MATERIALIZED (
    SELECT
        try_cast(regexp_extract(registry_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS registry_id,
        response_id,
        run_at,
        json_extract(if(json_valid(body), body, NULL), '$.data') AS data
    FROM history_responses
    WHERE http_status = 200
)
SELECT registry_id, run_at, json_extract(data, '$[*]') AS elements
FROM parsed
WHERE registry_id IS NOT NULL
    AND json_type(data) = 'ARRAY'
    AND list_has_all(['OBJECT'], json_type(data, '$[*]'))
QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY response_id DESC) = 1
