WITH marked AS (
    SELECT user_id, ts, usd_value,
        coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) > 1800e6, true) AS opens
    FROM ${valued_events}
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS num_transactions,
    sum(usd_value) AS volume_usd
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
GROUP BY user_id, visit
