WITH aged AS (
    SELECT symbol, date, snapshot_date - date AS age,
        count(DISTINCT snapshot_date) OVER (PARTITION BY symbol, date) AS num_snapshots
    FROM ${quotes}
    WHERE is_current AND is_sound
)
SELECT symbol, count(*) AS num_quotes, count(*) FILTER (age > 0) AS num_stale, count(*) FILTER (age < 0) AS num_ahead,
    CAST(max(age) AS INTEGER) AS max_age_days, count(DISTINCT date) FILTER (num_snapshots > 1) AS repeated_dates
FROM aged
GROUP BY symbol
HAVING bool_or(age <> 0)
