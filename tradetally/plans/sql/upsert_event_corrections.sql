WITH versions AS (
    SELECT * FROM market_events UNION ALL BY NAME SELECT * FROM ${event_records} WHERE reason IS NULL
)
SELECT ident, landed_at, ts, project_id, user_id, symbol, amount, count(*) OVER (PARTITION BY ident) AS num_versions
FROM (WITH market_events AS (SELECT * FROM versions) SELECT * FROM ${event_amounts})
WHERE ident IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ident
    ORDER BY landed_at DESC, amount DESC NULLS LAST, ts DESC NULLS LAST, project_id DESC NULLS LAST,
        symbol DESC NULLS LAST, user_id DESC NULLS LAST
)
