WITH moves AS ${plausible_returns}, pairs AS (
    SELECT own.symbol, own.rate_return AS y, market.rate_return AS x
    FROM moves AS own JOIN moves AS market ON market.date = own.date AND market.symbol = 'MATIC'
    WHERE own.symbol <> 'MATIC'
)
SELECT symbol, CAST(count(*) AS INTEGER) AS num_days, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
    regr_r2(y, x) AS r_squared
FROM pairs
GROUP BY symbol
HAVING count(*) >= 10 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
