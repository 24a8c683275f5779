SELECT account_id, CAST(year(date) AS INTEGER) AS year, COALESCE(asset, ticker) AS instrument, currency,
       COUNT(*) AS payments, CAST(SUM(price * quantity) AS DECIMAL(38, 6)) AS gross,
       CAST(SUM(fee) AS DECIMAL(38, 6)) AS fees
FROM ledger
WHERE operation = 'BUY' AND type = 'D' AND date IS NOT NULL
GROUP BY ALL
