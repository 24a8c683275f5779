WITH quotes AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) AS t, MAX(c) AS value
    FROM prices WHERE ticker = 'USD000UTSTOM' AND time IS NOT NULL
    GROUP BY 1
), days AS (
    SELECT CAST(d AS DATE) AS date, d + INTERVAL '23:59:59' AS eod
    FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '{as_of}', INTERVAL 1 DAY) g(d)
), picked AS (
    SELECT days.date, quotes.t, quotes.value FROM days ASOF LEFT JOIN quotes ON days.eod >= quotes.t
)
SELECT date, 'USD' AS from_currency, 'RUB' AS to_currency,
       CASE WHEN value <> 0 THEN CAST(value AS DOUBLE) END AS factor, t AS quote_time FROM picked
UNION ALL
SELECT date, 'RUB', 'USD', CASE WHEN value <> 0 THEN 1.0 / CAST(value AS DOUBLE) END, t FROM picked
