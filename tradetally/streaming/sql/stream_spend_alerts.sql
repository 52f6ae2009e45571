WITH running AS (
    SELECT user_id, date, ts, usd_value, sum(usd_value) OVER (PARTITION BY user_id, date ORDER BY ts) AS so_far
    FROM ${valued_events}
    WHERE user_id IS NOT NULL AND usd_value > 0
)
SELECT user_id, date, min(ts) FILTER (round(so_far, 6) >= 250) AS crossed_at, sum(usd_value) AS day_volume_usd,
    count(*) AS num_transactions
FROM running
GROUP BY user_id, date
HAVING crossed_at IS NOT NULL
