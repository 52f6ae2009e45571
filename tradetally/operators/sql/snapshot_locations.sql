SELECT date AS snapshot_date, count(*) AS num_events,
    'https://rates.example.invalid/v1/exchangerate/USD?time=' || date AS request_url,
    'raw/exchange-rates/' || date || '.json' AS landing_path
FROM ${event_members}
WHERE date IS NOT NULL
GROUP BY date
