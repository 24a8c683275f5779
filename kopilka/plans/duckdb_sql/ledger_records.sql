-- Every record of every export with its raw field text and typed id (before choosing versions).
SELECT e.export_id, e.account_id, j.value AS rec,
       CASE WHEN regexp_full_match(json_extract_string(j.value, '$.id'), '-?[0-9]+')
            THEN CAST(json_extract_string(j.value, '$.id') AS BIGINT) END AS id
FROM ledger_exports e, json_each(e.payload, '$.transactions') j
