SELECT response_id, position, time, date, CAST(make_timestamp(epoch_us(quoted_at)) AS DATE) AS utc_date
FROM ${quotes}
WHERE time IS NOT NULL
