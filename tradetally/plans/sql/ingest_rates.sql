SELECT * FROM ${project_rate_rows} WHERE snapshot_date IN (SELECT snapshot_date FROM ${dated_requests})
