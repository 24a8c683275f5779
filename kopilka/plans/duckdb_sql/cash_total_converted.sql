WITH balances AS (
    SELECT account_id, currency, CAST(SUM(effect) AS DOUBLE) AS value
    FROM cash_effects GROUP BY account_id, currency HAVING SUM(effect) IS NOT NULL
), rate AS (
    SELECT c AS value FROM prices
    WHERE ticker = 'USD000UTSTOM' AND CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) <= TIMESTAMP '{as_of} 23:59:59'
    ORDER BY time DESC, c DESC NULLS LAST LIMIT 1
), targets(target) AS (VALUES ('RUB'), ('USD')),
converted AS (
    SELECT b.account_id, t.target,
           CASE WHEN b.currency = t.target THEN b.value
                WHEN b.currency = 'USD' AND t.target = 'RUB' THEN b.value * NULLIF(CAST((SELECT value FROM rate) AS DOUBLE), 0)
                WHEN b.currency = 'RUB' AND t.target = 'USD' THEN b.value / NULLIF(CAST((SELECT value FROM rate) AS DOUBLE), 0)
           END AS amount
    FROM balances b, targets t
)
SELECT account_id, target AS currency, SUM(amount) AS total, COUNT(*) FILTER (WHERE amount IS NULL) AS unconverted
FROM converted GROUP BY account_id, target
