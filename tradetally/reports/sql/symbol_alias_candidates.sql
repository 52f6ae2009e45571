WITH missing AS (
    SELECT date, symbol, upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS fold
    FROM ${valued_events}
    WHERE rate IS NULL
), quoted AS (
    SELECT date, symbol AS candidate, upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS fold FROM ${day_rates}
)
SELECT symbol, candidate, count(*) AS num_events, count(DISTINCT date) AS num_days
FROM missing JOIN quoted USING (date, fold)
WHERE fold <> ''
GROUP BY ALL
