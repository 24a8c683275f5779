WITH seq AS (
    SELECT export_id,
           LAG(export_id) OVER (PARTITION BY account_id ORDER BY exported_at, export_id) AS previous_export_id,
           LAG(exported_at) OVER (PARTITION BY account_id ORDER BY exported_at, export_id) AS previous_exported_at
    FROM ledger_exports
), one AS (
    SELECT * FROM export_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_id, id ORDER BY pos DESC) = 1
), cur AS (
    SELECT o.*, s.previous_export_id, s.previous_exported_at
    FROM one o JOIN seq s USING (export_id) WHERE s.previous_export_id IS NOT NULL
)
SELECT c.account_id, c.export_id, c.previous_export_id, c.id,
       CASE WHEN p.id IS NOT NULL THEN 'changed' ELSE 'backdated' END AS kind,
       CASE WHEN p.id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_filter([
                CASE WHEN c.transaction_code IS DISTINCT FROM p.transaction_code THEN 'transaction_code' END,
                CASE WHEN c.asset IS DISTINCT FROM p.asset THEN 'asset' END,
                CASE WHEN c.assetname IS DISTINCT FROM p.assetname THEN 'assetname' END,
                CASE WHEN c.date IS DISTINCT FROM p.date THEN 'date' END,
                CASE WHEN c.price IS DISTINCT FROM p.price THEN 'price' END,
                CASE WHEN c.ticker IS DISTINCT FROM p.ticker THEN 'ticker' END,
                CASE WHEN c.quantity IS DISTINCT FROM p.quantity THEN 'quantity' END,
                CASE WHEN c.fee IS DISTINCT FROM p.fee THEN 'fee' END,
                CASE WHEN c.nkd IS DISTINCT FROM p.nkd THEN 'nkd' END,
                CASE WHEN c.nominal IS DISTINCT FROM p.nominal THEN 'nominal' END,
                CASE WHEN c.note IS DISTINCT FROM p.note THEN 'note' END,
                CASE WHEN c.currency IS DISTINCT FROM p.currency THEN 'currency' END,
                CASE WHEN c.type IS DISTINCT FROM p.type THEN 'type' END,
                CASE WHEN c.operation IS DISTINCT FROM p.operation THEN 'operation' END], lambda x: x IS NOT NULL)) END AS changed_fields
FROM cur c LEFT JOIN one p ON p.export_id = c.previous_export_id AND p.id = c.id
WHERE (p.id IS NOT NULL AND (c.transaction_code IS DISTINCT FROM p.transaction_code OR c.asset IS DISTINCT FROM p.asset OR c.assetname IS DISTINCT FROM p.assetname OR c.date IS DISTINCT FROM p.date OR c.price IS DISTINCT FROM p.price OR c.ticker IS DISTINCT FROM p.ticker OR c.quantity IS DISTINCT FROM p.quantity OR c.fee IS DISTINCT FROM p.fee OR c.nkd IS DISTINCT FROM p.nkd OR c.nominal IS DISTINCT FROM p.nominal OR c.note IS DISTINCT FROM p.note OR c.currency IS DISTINCT FROM p.currency OR c.type IS DISTINCT FROM p.type OR c.operation IS DISTINCT FROM p.operation))
   OR (p.id IS NULL AND c.date <= CAST(c.previous_exported_at AT TIME ZONE 'UTC' AS DATE))
