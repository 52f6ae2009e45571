-- Each response with its verdict and the elements of its rates.
WITH objects AS (
    SELECT *, CASE
        WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN body
    END AS document
    FROM rate_responses
), listed AS (
    SELECT *, coalesce(json_type(document, '$.rates'), 'NULL') AS rates_type,
        json_extract(document, '$.rates[*]') AS quotes
    FROM objects
)
SELECT *, CASE
    WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
    WHEN document IS NULL OR rates_type NOT IN ('NULL', 'ARRAY') THEN 'malformed'
    WHEN rates_type = 'NULL' OR len(quotes) = 0 THEN 'empty'
    WHEN list_bool_and(list_transform(quotes, lambda quote:
        coalesce(json_type(quote), 'NULL') = 'OBJECT'
        AND coalesce(json_type(quote, '$.asset_id_quote'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(quote, '$.rate'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND (json_extract_string(quote, '$.time') IS NULL OR (
            regexp_full_match(
                json_extract_string(quote, '$.time'),
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            AND coalesce(TRY_CAST(left(json_extract_string(quote, '$.time'), 10) AS DATE) >= '0001-01-01', false)))
    )) THEN 'usable'
    ELSE 'malformed'
END AS verdict
FROM listed
