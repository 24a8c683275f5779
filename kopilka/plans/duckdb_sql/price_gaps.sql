WITH days AS (
    SELECT DISTINCT ticker, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM prices
), bounds AS (
    SELECT ticker, MIN(day) AS lo, MAX(day) AS hi FROM days GROUP BY ticker
), candidates AS (
    SELECT b.ticker, CAST(g.d AS DATE) AS date
    FROM bounds b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
)
SELECT c.ticker, c.date FROM candidates c
WHERE c.date > (SELECT lo FROM bounds b WHERE b.ticker = c.ticker)
  AND c.date < (SELECT hi FROM bounds b WHERE b.ticker = c.ticker)
  AND isodow(c.date) <= 5
  AND NOT EXISTS (SELECT 1 FROM days d WHERE d.ticker = c.ticker AND d.day = c.date)
