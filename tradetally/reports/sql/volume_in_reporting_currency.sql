WITH valued AS (
    SELECT date, project_id,
        CASE symbol WHEN 'MATIC' THEN CAST(amount AS DOUBLE) ELSE usd_value * cross_rate END AS worth
    FROM ${valued_events}
    LEFT JOIN (SELECT date, rate AS cross_rate FROM ${day_rates} WHERE symbol = 'MATIC') USING (date)
)
SELECT date, project_id, count(*) AS num_transactions, count(*) - count(worth) AS num_unconverted,
    sum(worth) AS total_volume
FROM valued
GROUP BY ALL
