SELECT snapshot_date, * EXCLUDE (snapshot_date)
FROM rate_responses
WHERE snapshot_date IN (SELECT snapshot_date FROM ${dated_requests})
