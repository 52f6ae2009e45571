WITH prices AS (
    SELECT project_id, item, CAST(date_trunc('week', date) AS DATE) AS week_start, geomean(usd_value) AS price
    FROM ${valued_events}
    WHERE event IN ('purchase', 'sale') AND usd_value > 0 AND project_id IS NOT NULL AND item IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT this.project_id, this.week_start, count(*) AS num_items, count(earlier.price) AS num_matched,
        geomean(this.price / earlier.price) AS price_change
    FROM prices AS this
    LEFT JOIN prices AS earlier
        ON earlier.project_id = this.project_id AND earlier.item = this.item
        AND earlier.week_start = this.week_start - 7
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(price_change, 1)) OVER (PARTITION BY project_id ORDER BY week_start) AS price_index
FROM changes
