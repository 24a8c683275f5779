WITH RECURSIVE universe AS (
    SELECT ticker, MIN(started_at) AS started_at
    FROM (SELECT ticker, date AS started_at FROM ledger WHERE ticker IS NOT NULL AND ticker <> 'MONEY'
          UNION ALL SELECT 'USD000UTSTOM', DATE '2016-01-01') u
    GROUP BY ticker
), windows(ticker, window_no, window_from) AS (
    SELECT ticker, 1, CAST(started_at AS TIMESTAMP)
    FROM universe WHERE started_at IS NOT NULL AND CAST(started_at AS TIMESTAMP) < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT ticker, window_no + 1, window_from + INTERVAL 1 YEAR
    FROM windows WHERE window_from + INTERVAL 1 YEAR < TIMESTAMP '2025-01-01'
)
SELECT ticker, CAST(window_no AS INTEGER) AS window_no, window_from,
       LEAST(TIMESTAMP '2025-01-01', window_from + INTERVAL 1 YEAR) AS window_to
FROM windows
