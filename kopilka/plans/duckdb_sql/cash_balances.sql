SELECT account_id, currency, CAST(SUM(effect) AS DECIMAL(38, 6)) AS value
FROM cash_effects
GROUP BY account_id, currency
