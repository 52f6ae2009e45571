-- Every quote of every usable response, as sent and with its defaults.
WITH elements AS (
    SELECT response_id, snapshot_date, is_current, unnest(quotes) AS quote,
        CAST(generate_subscripts(quotes, 1) - 1 AS INTEGER) AS position
    FROM ${usable_responses}
), sent AS (
    SELECT * EXCLUDE (quote), json_extract_string(quote, '$.time') AS time,
        json_extract_string(quote, '$.asset_id_quote') AS sent_symbol,
        CAST(json_extract_string(quote, '$.rate') AS DOUBLE) AS sent_rate
    FROM elements
)
SELECT *, coalesce(sent_symbol, '') AS symbol, coalesce(sent_rate, 0) AS rate,
    coalesce(CAST(left(time, 10) AS DATE), DATE '0001-01-01') AS date,
    CAST(regexp_replace(time, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS quoted_at,
    symbol <> '' AND rate > 0 AND isfinite(rate) AND time IS NOT NULL AS is_sound
FROM sent
