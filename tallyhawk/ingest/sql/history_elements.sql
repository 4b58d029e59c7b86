-- needs: latest_histories
WITH elements AS (
    SELECT registry_id, run_at, generate_subscripts(elements, 1) - 1 AS place, unnest(elements) AS element
    FROM latest_histories
)
SELECT
    registry_id,
    place::INTEGER AS event_position,
    if(run_at = (SELECT max(run_at) FROM history_responses), 'api', 'cache') AS origin,
    element ->> 'id' AS member_id,
    element ->> 'name' AS spender_name,
    element ->> 'ballot_name' AS ballot_name,
    element ->> 'party' AS party,
    element ->> 'state_code' AS state_code,
    element ->> 'term' AS term,
    element ->> 'event_at' AS event_at,
    element ->> 'standing' AS standing,
    element ->> 'seat_type' AS seat_type,
    element ->> 'note' AS note
FROM elements
