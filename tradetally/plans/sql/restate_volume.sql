SELECT date, project_id, count(amount) FILTER (action <> 'kept') AS num_repriced,
    sum(CAST(amount AS DOUBLE) / previous_rate) AS old_volume_usd,
    sum(CAST(amount AS DOUBLE) / rate) AS new_volume_usd
FROM ${event_amounts} LEFT JOIN ${merge_rate_revisions} USING (date, symbol)
GROUP BY date, project_id
HAVING num_repriced > 0
