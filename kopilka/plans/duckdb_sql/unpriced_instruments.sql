WITH universe AS (
    SELECT ticker, MIN(started_at) AS started_at
    FROM (SELECT ticker, date AS started_at FROM ledger WHERE ticker IS NOT NULL AND ticker <> 'MONEY'
          UNION ALL SELECT 'USD000UTSTOM', DATE '2016-01-01') u
    GROUP BY ticker
)
SELECT u.ticker, u.started_at,
       (SELECT COUNT(DISTINCT l.account_id) FROM ledger l WHERE l.ticker = u.ticker OR l.asset = u.ticker) AS accounts,
       (SELECT COUNT(*) FROM ledger l WHERE l.ticker = u.ticker OR l.asset = u.ticker) AS "rows"
FROM universe u
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.ticker = u.ticker)
