-- Each event with its symbol and its amount in whole units.
SELECT *,
    CASE raw_symbol WHEN 'USDC.E' THEN 'USDCE' ELSE raw_symbol END AS symbol,
    CAST(CASE raw_symbol
        WHEN 'MATIC' THEN 0.000000001
            * CAST(sign(billionths) * ((abs(billionths) + 500000000000000000) // 1000000000000000000) AS DECIMAL(28, 0))
        ELSE number
    END AS DECIMAL(38, 9)) AS amount
FROM ${event_members}
