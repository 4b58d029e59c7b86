SELECT spender_id, spender_name, min(data_as_of) AS first_alert, max(data_as_of) AS last_alert, count(*) AS publications
FROM alert_snapshots
GROUP BY ALL
