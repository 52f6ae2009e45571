SELECT date, symbol, coalesce(revision.rate, target.rate) AS rate, target.rate AS previous_rate,
    CASE WHEN target.rate IS NULL THEN 'inserted' WHEN revision.rate <> target.rate THEN 'updated' ELSE 'kept' END
        AS action
FROM ${day_rates} AS target FULL JOIN ${revised_rates} AS revision USING (date, symbol)
