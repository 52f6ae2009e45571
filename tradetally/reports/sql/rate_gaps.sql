WITH gaps AS (
    SELECT symbol, date + 1 AS gap_start, lead(date) OVER by_date - 1 AS gap_end,
        CAST(gap_end - date AS INTEGER) AS num_days, rate AS rate_before, lead(rate) OVER by_date AS rate_after
    FROM ${day_rates}
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
)
SELECT gaps.*, count(trade.date) AS num_events
FROM gaps LEFT JOIN ${event_amounts} AS trade ON trade.symbol = gaps.symbol AND trade.date BETWEEN gap_start AND gap_end
WHERE num_days > 0
GROUP BY ALL
