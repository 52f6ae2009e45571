WITH payments AS (
    SELECT project_id, item, CAST(date_trunc('week', date) AS DATE) AS week_start, symbol, amount, usd_value
    FROM ${valued_events}
    WHERE amount > 0 AND ts IS NOT NULL AND project_id IS NOT NULL AND symbol IS NOT NULL AND item IS NOT NULL
), prices AS (
    SELECT project_id, item, week_start, median(usd_value) AS price FROM payments GROUP BY ALL
)
SELECT symbol, week_start, count(*) AS num_observations, count(DISTINCT (project_id, item)) AS num_items,
    median(CAST(amount AS DOUBLE) / price) AS implied_rate
FROM payments JOIN prices USING (project_id, item, week_start)
WHERE usd_value IS NULL AND price IS NOT NULL
GROUP BY ALL
