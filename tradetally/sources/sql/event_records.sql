-- Each record of the event files, typed, with the reason why it is bad if it is.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){16}') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) END AS cells
    FROM event_csv_lines
    WHERE line_no <> 1 AND line <> ''
), checked AS (
    SELECT *,
        CASE WHEN cells[2] >= '0001' AND regexp_full_match(
            cells[2], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        THEN TRY_CAST(cells[2] || CASE WHEN regexp_matches(cells[2][20:], '[Z+-]') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS ts,
        list_transform([cells[4], cells[6]], lambda cell:
            CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS BIGINT) END) AS integers,
        list_transform(cells[15:16], lambda cell: cell IS NULL OR (json_valid(cell) AND NOT regexp_matches(
            regexp_replace(cell, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'))) AS json_fits
    FROM split
)
SELECT cells[1] AS app, ts, cells[3] AS event, integers[1] AS project_id, cells[5] AS source, integers[2] AS ident,
    cells[7] AS user_id, cells[8] AS session_id, cells[9] AS country, cells[10] AS device_type,
    cells[11] AS device_os, cells[12] AS device_os_ver, cells[13] AS device_browser, cells[14] AS device_browser_ver,
    cells[15] AS props, cells[16] AS nums, landed_at, file_name, line_no, line,
    CASE
        WHEN cells IS NULL THEN 'shape'
        WHEN cells[2] IS NOT NULL AND ts IS NULL THEN 'ts'
        WHEN cells[4] IS NOT NULL AND integers[1] IS NULL THEN 'project_id'
        WHEN cells[6] IS NOT NULL AND integers[2] IS NULL THEN 'ident'
        WHEN NOT json_fits[1] THEN 'props'
        WHEN NOT json_fits[2] THEN 'nums'
    END AS reason
FROM checked
