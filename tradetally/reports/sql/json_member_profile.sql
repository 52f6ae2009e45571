WITH cells AS (
    SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS date, unnest(['props', 'nums']) AS column_name,
        unnest([props, nums]) AS cell
    FROM market_events
), objects AS (
    SELECT *, CASE
        WHEN json_valid(cell) AND regexp_matches(cell, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(cell, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN cell
    END AS document
    FROM cells
    WHERE cell IS NOT NULL
), members AS (
    SELECT date, column_name, unnest(json_keys(document)) AS member, unnest(json_type(document, '$.*')) AS found
    FROM objects
    UNION ALL
    SELECT date, column_name, NULL, 'not_object' FROM objects WHERE document IS NULL
)
SELECT column_name, member,
    CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(found) END AS json_type,
    count(*) AS num_events, min(date) AS first_date, max(date) AS last_date
FROM members
GROUP BY ALL
