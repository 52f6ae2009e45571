-- Every day from a project's first event to its last.
WITH active AS (
    SELECT project_id, date, count(*) AS num_events, sum(usd_value) AS usd_value
    FROM ${valued_events}
    WHERE date IS NOT NULL AND project_id IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT project_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM active
    GROUP BY project_id
)
SELECT project_id, date, coalesce(num_events, 0) AS num_transactions, coalesce(usd_value, 0) AS volume_usd
FROM calendar LEFT JOIN active USING (project_id, date)
