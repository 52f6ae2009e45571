SELECT date, project_id, symbol, num_transactions,
    nullif(count(exchange_rates.date), 0) AS num_rate_rows,
    CAST(sum(num_transactions) AS BIGINT) AS reported_transactions
FROM ${agg_currency_totals} LEFT JOIN exchange_rates USING (date, symbol)
GROUP BY ALL
