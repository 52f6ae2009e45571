SELECT *,
    row_number() OVER (PARTITION BY snapshot_date, page_id ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
FROM ${decoded_responses}
WHERE verdict = 'usable'
