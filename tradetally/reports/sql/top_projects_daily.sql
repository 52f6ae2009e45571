WITH ranked AS (
    SELECT date,
        CAST(row_number() OVER (PARTITION BY date ORDER BY round(volume_usd, 6) DESC, project_id) AS INTEGER) AS rank,
        project_id, volume_usd AS total_volume_usd,
        volume_usd / sum(volume_usd) OVER (PARTITION BY date) AS market_share
    FROM ${project_days}
    WHERE round(volume_usd, 6) > 0
)
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday ON yesterday.project_id = today.project_id AND yesterday.date = today.date - 1
WHERE today.rank <= 10
