SELECT *, CAST(amount AS DOUBLE) / rate AS usd_value
FROM ${event_amounts} LEFT JOIN ${day_rates} USING (date, symbol)
