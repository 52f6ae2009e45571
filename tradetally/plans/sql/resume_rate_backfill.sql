WITH days AS (
    SELECT snapshot_date, count(*) AS num_requests
    FROM ${dated_requests}
    WHERE snapshot_date IS NOT NULL
    GROUP BY snapshot_date
), usable AS (
    SELECT response_id, is_current, len(quotes) AS size FROM ${usable_responses}
)
SELECT snapshot_date, num_requests, count(DISTINCT page_id) AS num_pages,
    count(*) FILTER (is_current) AS pages_stored,
    count(response_id) - count(size) AS failed_attempts,
    CAST(coalesce(sum(size) FILTER (is_current), 0) AS BIGINT) AS num_quotes,
    CASE
        WHEN num_pages = 0 THEN 'missing'
        WHEN pages_stored = 0 THEN 'failed'
        WHEN pages_stored < num_pages THEN 'partial'
        ELSE 'complete'
    END AS state
FROM days LEFT JOIN rate_responses USING (snapshot_date) LEFT JOIN usable USING (response_id)
GROUP BY snapshot_date, num_requests
