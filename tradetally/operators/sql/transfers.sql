SELECT *,
    CASE event WHEN 'purchase' THEN user_id ELSE counterparty END AS buyer,
    CASE event WHEN 'purchase' THEN counterparty ELSE user_id END AS seller
FROM ${valued_events}
WHERE event IN ('purchase', 'sale') AND user_id <> counterparty
