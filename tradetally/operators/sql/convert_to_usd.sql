SELECT date, project_id, currency_symbol AS symbol, currency_value AS total_amount,
    sum(volume_usd) AS reported_volume_usd
FROM ${priced_currency_totals}
GROUP BY ALL
