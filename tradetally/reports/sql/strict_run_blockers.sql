WITH judged AS (
    SELECT date, project_id, symbol, CASE
        WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
        WHEN amount IS NOT NULL AND EXISTS (
            SELECT 1 FROM exchange_rates AS known
            WHERE known.date = trade.date AND known.symbol = trade.symbol AND rate = 0
        ) THEN 'zero_rate'
    END AS problem
    FROM ${event_amounts} AS trade
)
SELECT problem, date, project_id, symbol, count(*) AS num_events FROM judged WHERE problem IS NOT NULL GROUP BY ALL
