SELECT ident, ts, project_id, user_id, props, nums FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM market_events)
