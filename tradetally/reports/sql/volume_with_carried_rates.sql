WITH valued AS (
    SELECT event.date, project_id, known.date AS rate_date,
        CASE WHEN event.date - known.date <= 7 THEN CAST(amount AS DOUBLE) / rate END AS worth
    FROM (SELECT date, project_id, symbol, amount FROM ${event_amounts}) AS event
    ASOF LEFT JOIN ${day_rates} AS known ON event.symbol = known.symbol AND event.date >= known.date
)
SELECT date, project_id, count(*) AS num_transactions, count(worth) FILTER (rate_date < date) AS num_carried,
    count(*) - count(worth) AS num_unpriced, sum(worth) AS total_volume_usd
FROM valued
GROUP BY ALL
