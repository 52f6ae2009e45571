WITH single AS (
    SELECT date, project_id, count(*) FILTER (copies > 1) AS num_affected, count(*) AS num_events,
        sum(usd_value) AS single_rate_volume_usd
    FROM ${valued_events}
    LEFT JOIN (SELECT date, symbol, count(*) AS copies FROM exchange_rates GROUP BY ALL) USING (date, symbol)
    GROUP BY ALL
)
SELECT single.date, single.project_id, num_affected, num_events, num_transactions AS reported_transactions,
    total_volume_usd AS reported_volume_usd, single_rate_volume_usd
FROM single JOIN ${agg_project_totals} AS report
    ON report.date = single.date AND report.project_id IS NOT DISTINCT FROM single.project_id
WHERE num_affected > 0
