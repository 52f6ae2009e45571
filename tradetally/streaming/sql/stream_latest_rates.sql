SELECT symbol, quoted_at, rate, response_id, count(*) OVER (PARTITION BY symbol) AS num_quotes
FROM ${quotes}
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, response_id DESC, rate DESC) = 1
