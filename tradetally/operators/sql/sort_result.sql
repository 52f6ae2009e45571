SELECT * FROM ${agg_project_totals} ORDER BY date NULLS FIRST, project_id NULLS FIRST
