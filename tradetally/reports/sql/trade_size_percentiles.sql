WITH sorted AS (
    SELECT project_id, count(*) AS n, list(usd_value ORDER BY usd_value) AS sizes
    FROM ${valued_events}
    WHERE usd_value > 0
    GROUP BY project_id
)
SELECT project_id, n AS num_trades, sizes[(50 * n + 99) // 100] AS p50_usd, sizes[(90 * n + 99) // 100] AS p90_usd,
    sizes[(99 * n + 99) // 100] AS p99_usd, sizes[n] AS max_usd, list_avg(sizes) AS mean_usd
FROM sorted
