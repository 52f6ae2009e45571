WITH spends AS (
    SELECT project_id, sum(usd_value) AS spend,
        row_number() OVER (PARTITION BY project_id ORDER BY sum(usd_value)) AS i,
        count(*) OVER (PARTITION BY project_id) AS n
    FROM ${valued_events}
    WHERE usd_value > 0 AND project_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY project_id, user_id
)
SELECT project_id, n AS num_users, sum(spend) AS volume_usd, sum(spend) FILTER (i > n - 10) / sum(spend) AS top10_share,
    CASE WHEN n > 1 THEN sum((2 * i - n - 1) * spend) / (n * sum(spend)) END AS gini
FROM spends
GROUP BY project_id, n
