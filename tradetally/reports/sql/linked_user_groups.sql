WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, session_id FROM market_events WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM seen AS a JOIN seen AS b USING (session_id)
    WHERE session_id <> ''
), reached AS (
    SELECT DISTINCT user_id, user_id AS member FROM seen
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
