WITH seen AS (
    SELECT CAST(ident AS HUGEINT) AS ident, min(ts) AS ts FROM market_events WHERE ident IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT *, lead(ident) OVER (ORDER BY ident) AS next_ident, lead(ts) OVER (ORDER BY ident) AS next_ts FROM seen
)
SELECT CAST(ident + 1 AS BIGINT) AS first_missing, CAST(next_ident - 1 AS BIGINT) AS last_missing,
    TRY_CAST(next_ident - ident - 1 AS BIGINT) AS num_missing, ts AS ts_before, next_ts AS ts_after
FROM pairs
WHERE next_ident > ident + 1
