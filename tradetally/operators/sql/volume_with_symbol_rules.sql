WITH ruled AS (
    SELECT date, project_id, coalesce(rate_symbol, raw_symbol) AS symbol, billionths,
        CAST('1' || repeat('0', CASE WHEN unit_power BETWEEN 0 AND 18 THEN unit_power ELSE 0 END) AS HUGEINT) AS divisor
    FROM ${event_members} LEFT JOIN symbol_rules USING (raw_symbol)
), totals AS (
    SELECT date, project_id, symbol, count(*) AS num_events,
        sum(sign(billionths) * ((abs(billionths) + divisor // 2) // divisor)) AS billionths
    FROM ruled
    GROUP BY ALL
)
SELECT date, project_id, CAST(sum(num_events) AS BIGINT) AS num_transactions,
    sum(CAST(billionths AS DOUBLE) / 1e9 / rate) FILTER (rate <> 0 AND isfinite(rate)) AS total_volume_usd
FROM totals LEFT JOIN exchange_rates USING (date, symbol)
GROUP BY ALL
