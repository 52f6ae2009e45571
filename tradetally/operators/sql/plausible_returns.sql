WITH rates AS ${day_rates}
SELECT today.symbol, today.date, ln(today.rate / yesterday.rate) AS rate_return
FROM rates AS today JOIN rates AS yesterday ON yesterday.symbol = today.symbol AND yesterday.date = today.date - 1
WHERE abs(ln(today.rate / yesterday.rate)) <= 0.5
