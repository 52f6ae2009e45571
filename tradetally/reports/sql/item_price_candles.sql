SELECT project_id, item, CAST(date_trunc('week', date) AS DATE) AS week_start,
    first(usd_value ORDER BY ts, usd_value) AS open_usd, max(usd_value) AS high_usd, min(usd_value) AS low_usd,
    last(usd_value ORDER BY ts, usd_value) AS close_usd, sum(usd_value) AS volume_usd, count(*) AS num_trades
FROM ${valued_events}
WHERE event IN ('purchase', 'sale') AND usd_value > 0 AND project_id IS NOT NULL AND item IS NOT NULL
GROUP BY ALL
