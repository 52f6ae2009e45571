WITH histories AS (
    SELECT project_id, date, num_transactions,
        list(CAST(num_transactions AS DOUBLE)) OVER (
            PARTITION BY project_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS history
    FROM ${project_days}
), centred AS (
    SELECT *, list_median(history) AS baseline FROM histories WHERE len(history) = 28
), measured AS (
    SELECT *, list_median(list_transform(history, lambda size: abs(size - baseline))) AS spread FROM centred
)
SELECT * EXCLUDE (history) FROM measured WHERE num_transactions > baseline + 5 * greatest(spread, 2)
