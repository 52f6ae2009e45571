WITH weekly AS (
    SELECT project_id, user_id, usd_value, CAST(date_trunc('week', date) AS DATE) AS week
    FROM ${valued_events}
    WHERE date IS NOT NULL AND project_id IS NOT NULL AND user_id IS NOT NULL
), members AS (
    SELECT project_id, user_id, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY project_id, min(week)) AS cohort_users
    FROM weekly
    GROUP BY project_id, user_id
)
SELECT project_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention,
    sum(usd_value) AS volume_usd
FROM weekly JOIN members USING (project_id, user_id)
GROUP BY project_id, cohort_week, weeks_since, cohort_users
