-- needs: history_elements
WITH typed AS (
    SELECT
        registry_id,
        event_position,
        nullif(trim(spender_name, ' '), '') AS spender_name,
        nullif(trim(party, ' '), '') AS party,
        nullif(trim(state_code, ' '), '') AS state_code,
        try_cast(regexp_extract(term, '^ *([0-9]{1,18}) *$', 1) AS INTEGER) AS term,
        try_strptime(
            replace(regexp_extract(event_at, '^ *((19|20)\d\d-\d\d-\d\d([T ]\d\d:\d\d(:\d\d)?)?) *$', 1), 'T', ' '),
            ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']
        ) AS event_at,
        standing,
        note
    FROM history_elements
)
SELECT * FROM typed WHERE term IN (56, 57) AND party IS NOT NULL AND event_at IS NOT NULL
