SELECT * FROM ${agg_project_totals}
