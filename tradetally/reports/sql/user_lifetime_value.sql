SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS num_transactions,
    count(DISTINCT session_id) AS num_sessions, count(DISTINCT date) AS active_days, sum(usd_value) AS volume_usd,
    first(source ORDER BY ts, source) FILTER (ts IS NOT NULL AND source <> '') AS first_source,
    first(project_id ORDER BY project_events DESC, project_id) FILTER (project_id IS NOT NULL) AS main_project_id
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, project_id) AS project_events FROM ${valued_events})
WHERE user_id IS NOT NULL
GROUP BY user_id
