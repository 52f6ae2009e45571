SELECT ident, project_id, date, raw_symbol, symbol, amount,
    CASE WHEN amount_text IS NULL THEN 'missing' WHEN amount IS NULL THEN 'bad' ELSE 'ok' END AS amount_status,
    usd_value
FROM ${valued_events}
