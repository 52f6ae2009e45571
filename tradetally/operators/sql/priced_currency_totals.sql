SELECT date, project_id, symbol AS currency_symbol, num_transactions, total_amount AS currency_value, rate,
    CASE WHEN rate <> 0 AND isfinite(rate) THEN CAST(total_amount AS DOUBLE) / rate END AS volume_usd
FROM ${agg_currency_totals} LEFT JOIN exchange_rates USING (date, symbol)
