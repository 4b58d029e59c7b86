-- needs: spender_deviation, audit_queue
WITH expected AS (
    SELECT row_number() OVER (ORDER BY deviation_rank, spender_id) AS list_position, spender_id AS expected_id
    FROM spender_deviation
    WHERE deviation_rank <= 15
),
published AS (SELECT queue_position AS list_position, spender_id AS published_id FROM audit_queue)
SELECT
    *,
    coalesce(expected_id = published_id, false) AS is_match,
    expected_id IS NOT NULL AND expected_id NOT IN (SELECT published_id FROM published) AS only_expected,
    published_id IS NOT NULL AND published_id NOT IN (SELECT expected_id FROM expected) AS only_published
FROM expected FULL JOIN published USING (list_position)
