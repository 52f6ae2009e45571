WITH used AS MATERIALIZED (
    SELECT *, CAST(date_trunc('week', date) AS DATE) AS week
    FROM (
        SELECT project_id, item, ts, date, buyer, seller, usd_value FROM ${transfers}
        UNION ALL
        SELECT project_id, item, ts, date, user_id, NULL, NULL FROM ${event_members} WHERE event = 'mint'
    )
    WHERE ts IS NOT NULL AND project_id IS NOT NULL AND item IS NOT NULL AND buyer IS NOT NULL
), so_far AS MATERIALIZED (
    SELECT used.*, week_start
    FROM (SELECT DISTINCT project_id, week AS week_start FROM used) AS weeks
    JOIN used ON used.project_id = weeks.project_id AND week <= week_start
), balances AS (
    SELECT project_id, week_start, item, account, sum(units) AS units
    FROM (
        SELECT *, buyer AS account, 1 AS units FROM so_far
        UNION ALL
        SELECT *, seller, -1 FROM so_far WHERE seller IS NOT NULL
    )
    GROUP BY ALL
), prices AS (
    SELECT project_id, week_start, item, first(usd_value ORDER BY ts DESC, usd_value DESC) AS price
    FROM so_far
    WHERE usd_value > 0
    GROUP BY ALL
)
SELECT project_id, week_start,
    count(DISTINCT account) FILTER (units > 0) AS num_holders,
    CAST(sum(greatest(units, 0)) AS BIGINT) AS units_held,
    sum(units * price) FILTER (units > 0) AS value_usd
FROM balances LEFT JOIN prices USING (project_id, week_start, item)
GROUP BY ALL
