WITH arrivals AS (
    SELECT date, CAST(greatest(CAST(make_timestamp(epoch_us(landed_at)) AS DATE) - date, 0) AS INTEGER) AS days_late,
        count(*) AS num_events, sum(usd_value) AS worth
    FROM ${valued_events}
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT date, days_late, num_events, CAST(sum(num_events) OVER so_far AS BIGINT) AS events_so_far,
    sum(worth) OVER so_far AS volume_usd_so_far,
    sum(num_events) OVER so_far / sum(num_events) OVER (PARTITION BY date) AS share_so_far
FROM arrivals
WINDOW so_far AS (PARTITION BY date ORDER BY days_late)
