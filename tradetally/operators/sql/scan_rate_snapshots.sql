SELECT response_id, snapshot_date, page_id, verdict,
    CASE verdict WHEN 'usable' THEN len(quotes) ELSE 0 END AS num_quotes, strlen(body) AS body_bytes
FROM ${decoded_responses}
