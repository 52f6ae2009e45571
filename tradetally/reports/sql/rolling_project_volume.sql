SELECT *,
    sum(volume_usd) OVER (by_date ROWS 6 PRECEDING) AS volume_7d_usd,
    sum(volume_usd) OVER (by_date ROWS 27 PRECEDING) AS volume_28d_usd,
    sum(volume_usd) OVER by_date AS cumulative_usd
FROM ${project_days}
WINDOW by_date AS (PARTITION BY project_id ORDER BY date)
