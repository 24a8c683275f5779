WITH candles AS (
    SELECT ticker, CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) AS t, c FROM prices
), firsts AS (
    SELECT ticker, CAST(MIN(t) AS DATE) AS first_day FROM candles GROUP BY ticker
), grid AS (
    SELECT f.ticker, CAST(d.day AS DATE) AS date, d.day + INTERVAL 1 DAY AS next_midnight
    FROM firsts f, generate_series(CAST(f.first_day AS TIMESTAMP), TIMESTAMP '{as_of}', INTERVAL 1 DAY) d(day)
)
SELECT g.ticker, g.date, k.c AS close, k.t AS close_time
FROM grid g ASOF LEFT JOIN candles k ON g.ticker = k.ticker AND g.next_midnight > k.t
