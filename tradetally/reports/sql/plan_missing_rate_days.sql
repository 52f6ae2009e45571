WITH known AS ${day_rates}, waiting AS (
    SELECT date, count(*) AS waiting_events, count(DISTINCT symbol) AS missing_symbols
    FROM ${valued_events}
    WHERE date IS NOT NULL AND amount IS NOT NULL AND rate IS NULL AND symbol IN (SELECT symbol FROM known)
    GROUP BY date
)
SELECT *, (SELECT count(*) FROM known WHERE known.date = waiting.date) AS quoted_symbols,
    EXISTS (SELECT 1 FROM ${dated_requests} WHERE snapshot_date = waiting.date) AS requested,
    CAST(row_number() OVER (ORDER BY waiting_events DESC, date) AS INTEGER) AS priority
FROM waiting
