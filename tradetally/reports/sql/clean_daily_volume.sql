WITH kept AS (
    SELECT * FROM ${valued_events}
    QUALIFY ident IS NULL OR 1 = row_number() OVER (
        PARTITION BY ident
        ORDER BY landed_at DESC, amount DESC NULLS LAST, ts DESC NULLS LAST, project_id DESC NULLS LAST,
            symbol DESC NULLS LAST
    )
)
SELECT date, project_id, count(*) AS num_transactions, count(*) - count(usd_value) AS num_unpriced,
    sum(usd_value) AS total_volume_usd
FROM kept
GROUP BY ALL
