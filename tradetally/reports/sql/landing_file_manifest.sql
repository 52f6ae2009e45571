WITH lines AS (
    SELECT 'events' AS kind, file_name, line_no AS place, record.line, reason IS NOT NULL AS is_bad
    FROM event_csv_lines LEFT JOIN ${event_records} AS record USING (file_name, line_no)
    UNION ALL
    SELECT 'rates', 'raw/exchange-rates/' || file_date || '.json', line_id, record.line, is_bad
    FROM rate_json_lines LEFT JOIN ${rate_records} AS record USING (file_date, line_id)
)
SELECT kind, file_name, count(*) AS num_lines, count(line) AS num_records, count(*) FILTER (is_bad) AS num_bad,
    min(place) FILTER (is_bad) AS first_bad, count(line) FILTER (num_files > 1) AS num_shared, num_bad = 0 AS accepted
FROM (SELECT *, count(DISTINCT file_name) OVER (PARTITION BY kind, line) AS num_files FROM lines)
GROUP BY kind, file_name
