WITH series_tickers AS (
    SELECT DISTINCT account_id, ticker FROM ledger WHERE ticker IS NOT NULL AND ticker <> 'MONEY'
), starts AS (
    SELECT account_id, MIN(date) AS start FROM ledger WHERE date IS NOT NULL GROUP BY account_id
), positions AS (
    SELECT s.account_id, s.ticker,
           SUM(CASE WHEN l.operation = 'BUY' AND l.type IN ('B', 'S') THEN l.quantity
                    WHEN l.operation = 'SELL' AND l.type = 'S' THEN -l.quantity END) AS quantity
    FROM series_tickers s
    JOIN ledger l ON l.account_id = s.account_id AND (l.ticker = s.ticker OR l.asset = s.ticker)
    WHERE l.date IS NOT NULL AND l.date <= DATE '{as_of}'
    GROUP BY s.account_id, s.ticker
), held AS (
    SELECT p.account_id, p.ticker FROM positions p JOIN starts s USING (account_id)
    WHERE s.start <= DATE '{as_of}' AND p.quantity > 0
), last_close AS (
    SELECT ticker, MAX(CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP)) AS t FROM prices
    WHERE CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) < TIMESTAMP '{as_of}' + INTERVAL 1 DAY
    GROUP BY ticker
)
SELECT h.account_id, h.ticker, CAST(c.t AS DATE) AS last_close_date,
       CAST(DATE '{as_of}' - CAST(c.t AS DATE) AS INTEGER) AS age_days
FROM held h LEFT JOIN last_close c USING (ticker)
WHERE c.t IS NULL OR DATE '{as_of}' - CAST(c.t AS DATE) > 5
