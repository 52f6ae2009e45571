SELECT request_id, snapshot_date IS NOT NULL AS valid, snapshot_date,
    CASE WHEN valid THEN 'https://rates.example.invalid/v1/exchangerate/USD?time=' || date_text END AS request_url,
    CASE WHEN valid THEN 'raw/exchange-rates/' || date_text || '.json' END AS landing_path,
    valid AND request_id = min(request_id) OVER (PARTITION BY snapshot_date) AS is_first
FROM ${dated_requests}
