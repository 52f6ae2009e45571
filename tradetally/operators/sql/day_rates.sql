SELECT date, symbol, max(rate) AS rate
FROM exchange_rates
WHERE date IS NOT NULL AND symbol IS NOT NULL AND rate > 0 AND isfinite(rate)
GROUP BY date, symbol
