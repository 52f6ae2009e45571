SELECT * FROM ${project_rate_rows}
