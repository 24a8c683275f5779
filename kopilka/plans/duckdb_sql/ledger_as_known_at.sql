-- Every version of each record: from the export that brought it until the one that replaced it.
WITH told AS (
    SELECT * FROM export_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY export_id DESC, pos DESC) = 1
), compared AS (
    SELECT t.*, to_json(row(account_id, transaction_code, asset, assetname, date, price, ticker, quantity, fee, nkd,
                            nominal, note, currency, type, operation)) AS body
    FROM told t
), versions AS (
    SELECT * FROM compared
    QUALIFY body IS DISTINCT FROM lag(body) OVER (PARTITION BY id ORDER BY exported_at)
)
SELECT account_id, id, transaction_code, asset, assetname, date, price, ticker, quantity, fee, nkd, nominal, note,
       currency, type, operation, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY id ORDER BY exported_at) AS valid_to
FROM versions
