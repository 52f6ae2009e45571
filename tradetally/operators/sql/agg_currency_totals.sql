SELECT date, project_id, symbol, count(*) AS num_transactions, sum(amount) AS total_amount
FROM ${event_amounts}
GROUP BY ALL
