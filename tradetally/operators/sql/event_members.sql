-- Each event with its UTC day and the JSON members that are read anywhere, as text.
WITH objects AS (
    -- Strict objects only, with their numbers put in quotes so that every digit survives.
    SELECT *, list_transform([props, nums], lambda cell: CASE
        WHEN json_valid(cell) AND regexp_matches(cell, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(cell, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN replace(replace(
            regexp_replace(cell, '("(?:[^"\\]|\\.)*")|(-?[0-9][0-9.eE+-]*)', '\1' || chr(1) || '\2' || chr(1), 'g'),
            chr(1) || chr(1), ''), chr(1), '"')
    END) AS cells
    FROM market_events
), read AS (
    SELECT *, list_transform(
        [
            json_extract(cells[1], '$.currencySymbol'), json_extract(cells[1], '$.item'),
            json_extract(cells[1], '$.counterparty'),
            json_extract(cells[2], '$.currencyValueDecimal'), json_extract(cells[2], '$.baseUnits')
        ],
        lambda value: CASE WHEN json_type(value) IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(value, '$') END
    ) AS members
    FROM objects
), numbered AS (
    SELECT *, list_transform(members[4:5], lambda text: CASE
        WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN TRY_CAST(trim(text) AS DECIMAL(38, 9))
    END) AS numbers
    FROM read
)
SELECT * EXCLUDE (cells, members, numbers),
    CAST(make_timestamp(epoch_us(ts)) AS DATE) AS date,
    members[1] AS raw_symbol, members[2] AS item, members[3] AS counterparty, members[4] AS amount_text,
    numbers[1] AS number, numbers[2] AS base_units,
    CAST(replace(CAST(numbers[1] AS VARCHAR), '.', '') AS HUGEINT) AS billionths
FROM numbered
