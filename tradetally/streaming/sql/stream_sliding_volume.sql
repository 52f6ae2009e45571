WITH placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        project_id, usd_value
    FROM ${valued_events}
    WHERE ts IS NOT NULL
)
SELECT window_start, project_id, count(*) AS num_transactions, sum(usd_value) AS total_volume_usd,
    max(usd_value) AS max_usd
FROM placed
GROUP BY ALL
