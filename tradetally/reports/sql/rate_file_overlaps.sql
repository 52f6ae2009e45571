WITH landed AS (
    SELECT file_date,
        EXISTS (SELECT 1 FROM exchange_rates AS loaded WHERE loaded.date = line.date AND loaded.symbol = line.symbol)
            AS is_loaded,
        EXISTS (
            SELECT 1 FROM exchange_rates AS loaded
            WHERE loaded.date = line.date AND loaded.symbol = line.symbol AND loaded.rate <> line.rate
        ) AS conflicts
    FROM (SELECT * EXCLUDE (line) FROM ${rate_records}) AS line
    WHERE NOT is_bad
)
SELECT file_date, count(*) AS num_rates, count(*) FILTER (is_loaded) AS num_already_loaded,
    count(*) FILTER (conflicts) AS num_conflicting
FROM landed
GROUP BY file_date
