-- The volume report.
SELECT date, project_id,
    CAST(sum(num_transactions) AS BIGINT) AS num_transactions,
    sum(volume_usd) AS total_volume_usd
FROM ${priced_currency_totals}
GROUP BY ALL
