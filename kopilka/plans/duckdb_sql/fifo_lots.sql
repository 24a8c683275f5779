WITH trades AS (
    SELECT *, SUM(quantity) OVER (PARTITION BY account_id, ticker, operation ORDER BY date, id
                                  ROWS UNBOUNDED PRECEDING) AS upto
    FROM ledger
    WHERE type = 'S' AND operation IN ('BUY', 'SELL') AND quantity > 0 AND ticker <> 'MONEY' AND date <= DATE '{as_of}'
), bought AS (
    SELECT *, upto - quantity AS since FROM trades WHERE operation = 'BUY'
), sold AS (
    SELECT *, upto - quantity AS since FROM trades WHERE operation = 'SELL'
), both_sides AS (
    SELECT b.account_id, b.ticker, b.id AS purchase_id, s.id AS sale_id,
           LEAST(b.upto, s.upto) - GREATEST(b.since, s.since) AS quantity,
           CAST(s.date - b.date AS INTEGER) AS days_held,
           CASE WHEN b.currency = s.currency THEN s.price - b.price END AS gain
    FROM bought b JOIN sold s
      ON b.account_id = s.account_id AND b.ticker = s.ticker AND b.since < s.upto AND s.since < b.upto
), unsold AS (
    SELECT b.account_id, b.ticker, b.id, NULL, b.quantity - COALESCE(SUM(m.quantity), 0),
           CAST(DATE '{as_of}' - b.date AS INTEGER), NULL
    FROM bought b LEFT JOIN both_sides m ON m.purchase_id = b.id
    GROUP BY b.account_id, b.ticker, b.id, b.quantity, b.date
), unbought AS (
    SELECT s.account_id, s.ticker, NULL, s.id, s.quantity - COALESCE(SUM(m.quantity), 0), NULL, NULL
    FROM sold s LEFT JOIN both_sides m ON m.sale_id = s.id
    GROUP BY s.account_id, s.ticker, s.id, s.quantity
)
SELECT account_id, ticker, purchase_id, sale_id, CAST(quantity AS DECIMAL(38, 6)) AS quantity, days_held,
       CAST(quantity * gain AS DECIMAL(38, 6)) AS profit
FROM (SELECT * FROM both_sides UNION ALL SELECT * FROM unsold UNION ALL SELECT * FROM unbought) lots
WHERE quantity > 0
