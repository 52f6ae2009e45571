SELECT CASE grouping(month, project_id, symbol)
        WHEN 0 THEN 'symbol' WHEN 1 THEN 'project' WHEN 3 THEN 'month' ELSE 'total'
    END AS level,
    month, project_id, symbol, count(*) AS num_transactions, count(DISTINCT user_id) AS num_users,
    sum(usd_value) AS total_volume_usd
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM ${valued_events})
GROUP BY ROLLUP (month, project_id, symbol)
