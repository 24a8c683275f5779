SELECT DISTINCT ticker FROM ledger WHERE starts_with(ticker, 'RU000A')
