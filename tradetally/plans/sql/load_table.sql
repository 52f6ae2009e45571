SELECT date, rate, symbol FROM exchange_rates
