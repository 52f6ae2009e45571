SELECT *, CAST(total_amount AS DOUBLE) / rate AS volume_usd
FROM ${agg_currency_totals} LEFT JOIN ${day_rates} USING (date, symbol)
