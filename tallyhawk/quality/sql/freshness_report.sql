-- needs: calendar_dimension
SELECT
    unnest(['monthly_deviation', 'spender_deviation', 'party_deviation', 'spend_concentration']) AS consumer_table,
    $now AS built_at,
    max(loaded_at) AS newest_load,
    min(loaded_at) AS oldest_load,
    round(date_diff('second', max(loaded_at), $now) * 1000 // 3600 * 0.001, 2)::DECIMAL(18, 2) AS age_hours,
    date_diff('second', max(loaded_at), $now) <= 26 * 3600 AS within_sla,
    max(period) AS latest_period,
    (SELECT max(period) FROM calendar_dimension WHERE is_closed) AS latest_closed
FROM ledger_staging
