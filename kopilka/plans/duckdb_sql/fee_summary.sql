SELECT account_id, CAST(year(date) AS INTEGER) AS year, currency,
       CAST(SUM(fee) AS DECIMAL(38, 6)) AS fees,
       CAST(COALESCE(SUM(price * quantity) FILTER (WHERE operation = 'SELL' AND type = 'F'), 0) AS DECIMAL(38, 6)) AS charges,
       CAST(COALESCE(SUM(price * quantity) FILTER (WHERE operation = 'SELL' AND type = 'TAX'), 0) AS DECIMAL(38, 6)) AS taxes
FROM ledger
WHERE date IS NOT NULL
GROUP BY ALL
