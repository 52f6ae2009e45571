WITH prices AS (
    SELECT symbol, date, CAST(date_trunc('month', date) AS DATE) AS month, 1 / rate AS price FROM ${day_rates}
), moves AS (
    SELECT today.symbol, today.month, ln(today.price / yesterday.price) AS change,
        today.price / max(today.price) OVER (PARTITION BY today.symbol, today.month ORDER BY today.date) AS of_peak
    FROM prices AS today
    LEFT JOIN prices AS yesterday ON yesterday.symbol = today.symbol AND yesterday.date = today.date - 1
)
SELECT symbol, month, CAST(count(*) AS INTEGER) AS num_days, CAST(count(change) AS INTEGER) AS num_returns,
    stddev_samp(change) AS volatility, min(of_peak) AS trough_ratio
FROM moves
GROUP BY ALL
