WITH tidy AS (
    SELECT usd_value, 'abcdefghijklmnopqrstuvwxyz' AS letters,
        nullif(translate(trim(country, ' '), letters, upper(letters)), '') AS country,
        nullif(translate(trim(device_type, ' '), upper(letters), letters), '') AS device_type,
        nullif(translate(trim(event, ' '), upper(letters), letters), '') AS event
    FROM ${valued_events}
)
SELECT CAST(grouping(country, device_type, event) AS INTEGER) AS rolled_up, country, device_type, event,
    count(*) AS num_transactions, sum(usd_value) AS total_volume_usd
FROM tidy
GROUP BY CUBE (country, device_type, event)
HAVING count(*) > 0
