WITH bases AS (
    SELECT symbol, CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS month, avg(rate) AS base_rate
    FROM ${day_rates}
    GROUP BY ALL
), monthly AS (
    SELECT project_id, month, sum(usd_value) AS volume_usd,
        sum(coalesce(CAST(amount AS DOUBLE) / base_rate, usd_value)) AS constant_volume_usd,
        count(base_rate) AS num_revalued
    FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM ${valued_events})
    LEFT JOIN bases USING (symbol, month)
    WHERE usd_value IS NOT NULL AND project_id IS NOT NULL
    GROUP BY ALL
)
SELECT this.project_id, this.month, this.volume_usd, earlier.volume_usd AS previous_volume_usd,
    this.constant_volume_usd, this.num_revalued
FROM monthly AS this
LEFT JOIN monthly AS earlier ON earlier.project_id = this.project_id AND earlier.month = this.month - INTERVAL 1 MONTH
