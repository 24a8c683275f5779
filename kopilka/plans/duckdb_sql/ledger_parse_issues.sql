WITH fields AS (
    SELECT r.export_id, r.id, f.field, json_extract_string(r.rec, '$.' || f.field) AS raw_value
    FROM records r, (VALUES ('id'), ('date'), ('price'), ('quantity'), ('fee'), ('nkd'), ('nominal')) f(field)
)
SELECT export_id, id, field, raw_value
FROM fields
WHERE raw_value IS NOT NULL AND raw_value <> ''
  AND CASE field
        WHEN 'id' THEN id IS NULL
        WHEN 'date' THEN NOT regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         OR try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') IS NULL
        ELSE TRY_CAST(raw_value AS DECIMAL(18, 6)) IS NULL
      END
