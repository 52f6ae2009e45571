WITH legs AS (
    SELECT * FROM ${transfers} WHERE ts IS NOT NULL AND project_id IS NOT NULL AND item IS NOT NULL
), judged AS (
    SELECT date, project_id, usd_value, EXISTS (
        SELECT 1 FROM legs AS back
        WHERE back.project_id = leg.project_id AND back.item = leg.item
            AND back.buyer = leg.seller AND back.seller = leg.buyer
            AND abs(epoch_us(back.ts) - epoch_us(leg.ts)) <= 168 * 3600e6
    ) AS returned
    FROM legs AS leg
)
SELECT date, project_id, count(*) FILTER (returned) AS num_round_trips, count(*) AS num_transfers,
    sum(usd_value) FILTER (returned) AS round_trip_usd, sum(usd_value) AS transfer_usd
FROM judged
GROUP BY date, project_id
HAVING num_round_trips > 0
