WITH history AS (
    SELECT symbol, quoted_at, max(rate) AS rate FROM ${quotes} WHERE is_current AND is_sound GROUP BY ALL
), valued AS (
    SELECT date, project_id,
        CASE WHEN epoch_us(ts) - epoch_us(quoted_at) <= 48 * 3600e6 THEN CAST(amount AS DOUBLE) / rate END AS worth
    FROM ${event_amounts} AS trade ASOF LEFT JOIN history ON trade.symbol = history.symbol AND ts >= quoted_at
)
SELECT date, project_id, count(*) AS num_transactions, count(worth) AS num_priced, sum(worth) AS total_volume_usd
FROM valued
GROUP BY ALL
