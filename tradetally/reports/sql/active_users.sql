WITH seen AS (
    SELECT DISTINCT project_id, user_id, date, min(date) OVER (PARTITION BY project_id, user_id) AS first_date
    FROM ${event_members}
    WHERE date IS NOT NULL AND project_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT day.project_id, day.date,
    count(DISTINCT user_id) FILTER (first_date = day.date) AS new_users,
    count(DISTINCT user_id) FILTER (seen.date = day.date) AS daily_users,
    count(DISTINCT user_id) FILTER (seen.date >= day.date - 6) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT project_id, date FROM seen) AS day
JOIN seen ON seen.project_id = day.project_id AND seen.date BETWEEN day.date - 27 AND day.date
GROUP BY ALL
