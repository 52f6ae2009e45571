WITH trades AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM ${transfers}
    WHERE usd_value > 0 AND project_id IS NOT NULL AND item IS NOT NULL
), resales AS (
    SELECT sale.project_id, sale.date, purchase.usd_value AS cost, sale.usd_value AS proceeds,
        (epoch_us(sale.ts) - epoch_us(purchase.ts)) / 3600e6 AS hours_held
    FROM trades AS sale
    JOIN trades AS purchase
        ON purchase.project_id = sale.project_id AND purchase.item = sale.item
        AND purchase.buyer = sale.seller AND purchase.ts <= sale.ts
    QUALIFY row_number() OVER (PARTITION BY sale.id ORDER BY purchase.ts DESC, purchase.usd_value DESC) = 1
)
SELECT project_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS num_resales,
    sum(cost) AS cost_usd, sum(proceeds) AS proceeds_usd, avg(hours_held) AS mean_hours_held
FROM resales
GROUP BY ALL
