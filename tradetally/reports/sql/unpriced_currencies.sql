WITH unpriced AS (
    SELECT *, CASE
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN date IS NULL THEN 'no_date'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN symbol NOT IN (SELECT symbol FROM ${day_rates}) THEN 'never_quoted'
        ELSE 'no_rate_that_day'
    END AS reason
    FROM ${valued_events}
    WHERE usd_value IS NULL
)
SELECT symbol, reason, count(*) AS num_events, count(DISTINCT project_id) AS num_projects,
    sum(amount) AS total_amount, min(date) AS first_date, max(date) AS last_date
FROM unpriced
GROUP BY ALL
