WITH base AS (
    SELECT account_id, ticker, currency FROM ledger WHERE ticker IS NOT NULL AND ticker <> 'MONEY'
), u AS (
    SELECT account_id, ticker, MIN(currency) AS original_currency, MIN(currency) AS currency
    FROM base GROUP BY account_id, ticker
    UNION
    SELECT account_id, ticker, MIN(currency), 'RUB' FROM base WHERE currency <> 'RUB' GROUP BY account_id, ticker
    UNION
    SELECT account_id, ticker, MIN(currency), 'USD' FROM base WHERE currency <> 'USD' GROUP BY account_id, ticker
)
SELECT account_id, ticker, original_currency, currency, ticker || ' ' || currency AS ticker_full FROM u
