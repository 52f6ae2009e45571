WITH powers AS (
    SELECT raw_symbol, number = base_units AS is_equal,
        CAST(round(log10(CAST(base_units AS DOUBLE) / CAST(number AS DOUBLE))) AS INTEGER) AS power
    FROM ${event_members}
    WHERE raw_symbol IS NOT NULL AND number > 0 AND base_units > 0
)
SELECT raw_symbol, count(*) AS num_events, count(*) FILTER (is_equal) AS num_equal,
    first(power ORDER BY frequency DESC, power) AS usual_power, 2 * num_equal > num_events AS in_base_units
FROM (SELECT *, count(*) OVER (PARTITION BY raw_symbol, power) AS frequency FROM powers)
GROUP BY raw_symbol
