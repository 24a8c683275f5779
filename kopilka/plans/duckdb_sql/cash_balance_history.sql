WITH starts AS (
    SELECT account_id, MIN(date) AS start FROM ledger WHERE date IS NOT NULL GROUP BY account_id
), currencies AS (
    SELECT DISTINCT account_id, currency FROM ledger WHERE date IS NOT NULL AND currency IS NOT NULL
), grid AS (
    SELECT c.account_id, c.currency, CAST(d.day AS DATE) AS date
    FROM currencies c JOIN starts s USING (account_id),
         generate_series(CAST(s.start AS TIMESTAMP), TIMESTAMP '{as_of}', INTERVAL 1 DAY) d(day)
)
SELECT g.account_id, g.currency, g.date, CAST(SUM(e.effect) AS DECIMAL(38, 6)) AS balance
FROM grid g LEFT JOIN cash_effects e
  ON e.account_id = g.account_id AND e.currency = g.currency AND e.date IS NOT NULL AND e.date <= g.date
GROUP BY g.account_id, g.currency, g.date
