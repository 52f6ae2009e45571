WITH audiences AS (
    SELECT project_id, user_id, count(*) OVER (PARTITION BY project_id) AS size
    FROM market_events
    WHERE project_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY project_id, user_id
)
SELECT a.project_id AS project_a, b.project_id AS project_b, count(*) AS shared_users, a.size AS users_a,
    b.size AS users_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.project_id < b.project_id
GROUP BY project_a, project_b, users_a, users_b
