-- Every line with its numbers, amounts and times as read (read_*) and its text as cleaned (clean_*).
-- needs: hashed_lines
WITH readings AS (
    SELECT
        *,
        try_cast(regexp_extract(
            COLUMNS('^(.*_id|.*_code|term|invoice_type|instalment|period_.*)$'), '^ *([0-9]{1,18}) *$', 1
        ) AS BIGINT) AS "read_\1",
        try_cast(regexp_extract(
            COLUMNS('^(.*_amount)$'), '^ *(-?[0-9]{1,10}(\.[0-9]{1,2})?) *$', 1
        ) AS DECIMAL(14, 2)) AS "read_\1",
        try_strptime(
            replace(regexp_extract(
                COLUMNS('^(issued_at|refunded_at)$'), '^ *((19|20)\d\d-\d\d-\d\d([T ]\d\d:\d\d(:\d\d)?)?) *$', 1
            ), 'T', ' '),
            ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']
        ) AS "read_\1",
        nullif(trim(COLUMNS(* EXCLUDE (entry_hash, file_year, loaded_at)), ' '), '') AS "clean_\0"
    FROM hashed_lines
)
SELECT
    *,
    coalesce(
        read_spender_id IS NOT NULL AND read_category_code IS NOT NULL AND read_net_amount IS NOT NULL
        AND read_period_month BETWEEN 1 AND 12 AND read_period_year BETWEEN 2000 AND 2099,
        false
    ) AS is_entry
FROM readings
