SELECT request_id, date_text, snapshot_date, count(response_id) AS num_responses
FROM ${dated_requests} LEFT JOIN rate_responses USING (snapshot_date)
GROUP BY ALL
