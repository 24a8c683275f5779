SELECT ticker, MIN(started_at) AS started_at
FROM (
    SELECT ticker, date AS started_at FROM ledger WHERE ticker IS NOT NULL AND ticker <> 'MONEY'
    UNION ALL
    SELECT 'USD000UTSTOM', DATE '2016-01-01'
) u
GROUP BY ticker
