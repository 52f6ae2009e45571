SELECT *, CASE
    WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
    THEN TRY_CAST(date_text AS DATE)
END AS snapshot_date
FROM rate_requests
