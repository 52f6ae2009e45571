SELECT response_id, count(*) AS num_quotes, min(sent_symbol) AS first_symbol, max(sent_symbol) AS last_symbol,
    min(sent_rate) AS lowest_rate, max(sent_rate) AS highest_rate
FROM ${quotes}
GROUP BY response_id
