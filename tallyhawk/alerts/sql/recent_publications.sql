SELECT
    row_number() OVER (ORDER BY published_at DESC, data_as_of DESC) AS top_position,
    published_at,
    data_as_of,
    count(*) AS rows_new,
    (sum(count(*)) OVER (PARTITION BY data_as_of ORDER BY published_at))::BIGINT AS snapshot_rows
FROM alert_snapshots
GROUP BY published_at, data_as_of
QUALIFY top_position <= 10
