WITH market_events AS (SELECT * FROM ${event_records} WHERE reason IS NULL)
SELECT file_name, date, symbol, count(*) AS num_events, count(DISTINCT user_id) AS num_users,
    sum(amount) AS total_amount
FROM ${event_amounts}
GROUP BY ALL
