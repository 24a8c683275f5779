-- Every record of every export, typed, with its export and position (before choosing versions).
SELECT e.account_id, e.export_id, e.exported_at, j.id AS pos,
           CASE WHEN regexp_full_match(json_extract_string(j.value, '$.id'), '-?[0-9]+')
                THEN CAST(json_extract_string(j.value, '$.id') AS BIGINT) END AS id,
           NULLIF(json_extract_string(j.value, '$.transaction_code'), '') AS transaction_code,
           NULLIF(split_part(json_extract_string(j.value, '$.asset'), ':', 1), '') AS asset,
           NULLIF(json_extract_string(j.value, '$.assetname'), '') AS assetname,
           CASE WHEN regexp_full_match(json_extract_string(j.value, '$.date'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(j.value, '$.date'), '%Y-%m-%d %H:%M:%S') AS DATE) END AS date,
           TRY_CAST(json_extract_string(j.value, '$.price') AS DECIMAL(18, 6)) AS price,
           NULLIF(split_part(json_extract_string(j.value, '$.ticker'), ':', 1), '') AS ticker,
           TRY_CAST(json_extract_string(j.value, '$.quantity') AS DECIMAL(18, 6)) AS quantity,
           TRY_CAST(json_extract_string(j.value, '$.fee') AS DECIMAL(18, 6)) AS fee,
           TRY_CAST(json_extract_string(j.value, '$.nkd') AS DECIMAL(18, 6)) AS nkd,
           TRY_CAST(json_extract_string(j.value, '$.nominal') AS DECIMAL(18, 6)) AS nominal,
           COALESCE(NULLIF(json_extract_string(j.value, '$.note'), ''), '-') AS note,
           NULLIF(json_extract_string(j.value, '$.currency'), '') AS currency,
           NULLIF(json_extract_string(j.value, '$.type'), '') AS type,
           NULLIF(json_extract_string(j.value, '$.operation'), '') AS operation
FROM ledger_exports e, json_each(e.payload, '$.transactions') j
