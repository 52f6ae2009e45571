-- Each record of the rate files, typed, with whether it is bad.
WITH objects AS (
    SELECT *, CASE
        WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(line, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN line
    END AS document
    FROM rate_json_lines
    WHERE line <> ''
), typed AS (
    SELECT *, json_extract_string(document, '$.date') AS date_text,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN TRY_CAST(date_text AS DATE) END AS date,
        TRY_CAST(json_extract_string(document, '$.rate') AS DOUBLE) AS rate,
        json_extract_string(document, '$.symbol') AS symbol
    FROM objects
)
SELECT line_id, file_date, line, date, rate, symbol,
    document IS NULL
        OR (date_text IS NOT NULL AND date IS NULL)
        OR coalesce(json_type(document, '$.rate'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(document, '$.symbol'), 'NULL') NOT IN ('NULL', 'VARCHAR') AS is_bad
FROM typed
