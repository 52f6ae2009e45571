SELECT date, symbol, rate
FROM ${quotes}
WHERE is_current AND is_sound
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY quoted_at DESC, rate DESC) = 1
