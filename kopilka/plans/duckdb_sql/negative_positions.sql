WITH series_tickers AS (
    SELECT DISTINCT account_id, ticker FROM ledger WHERE ticker IS NOT NULL AND ticker <> 'MONEY'
), starts AS (
    SELECT account_id, MIN(date) AS start FROM ledger WHERE date IS NOT NULL GROUP BY account_id
), moves AS (
    SELECT s.account_id, s.ticker, l.date,
           SUM(CASE WHEN l.operation = 'BUY' AND l.type IN ('B', 'S') THEN l.quantity
                    WHEN l.operation = 'SELL' AND l.type = 'S' THEN -l.quantity END) AS dq
    FROM series_tickers s
    JOIN ledger l ON l.account_id = s.account_id AND (l.ticker = s.ticker OR l.asset = s.ticker)
    WHERE l.date IS NOT NULL AND l.date <= DATE '{as_of}'
    GROUP BY s.account_id, s.ticker, l.date
), grid AS (
    SELECT t.account_id, t.ticker, CAST(g.d AS DATE) AS date
    FROM series_tickers t JOIN starts s USING (account_id),
         generate_series(CAST(s.start AS TIMESTAMP), TIMESTAMP '{as_of}', INTERVAL 1 DAY) g(d)
), quantities AS (
    SELECT g.account_id, g.ticker, g.date,
           (SELECT SUM(m.dq) FROM moves m
            WHERE m.account_id = g.account_id AND m.ticker = g.ticker AND m.date <= g.date) AS quantity
    FROM grid g
)
SELECT account_id, ticker, MIN(date) FILTER (WHERE quantity < 0) AS first_date,
       CAST(MIN(quantity) AS DECIMAL(38, 6)) AS min_quantity,
       COUNT(DISTINCT date) FILTER (WHERE quantity < 0) AS days_negative
FROM quantities
GROUP BY account_id, ticker
HAVING COUNT(*) FILTER (WHERE quantity < 0) > 0
