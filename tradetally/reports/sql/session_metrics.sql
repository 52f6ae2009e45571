WITH sessions AS (
    SELECT app, device_os, device_browser, count(*) OVER whole AS num_events, sum(usd_value) OVER whole AS worth,
        (max(epoch_us(ts)) OVER whole - epoch_us(ts)) / 1e6 AS seconds
    FROM ${valued_events}
    WHERE ts IS NOT NULL AND session_id <> ''
    WINDOW whole AS (PARTITION BY session_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_id ORDER BY ts, app NULLS LAST, device_os NULLS LAST, device_browser NULLS LAST
    )
)
SELECT app, device_os, device_browser, count(*) AS num_sessions, CAST(sum(num_events) AS BIGINT) AS num_transactions,
    median(seconds) AS median_seconds, sum(worth) AS volume_usd
FROM sessions
GROUP BY ALL
