SELECT 'missing' AS problem, export_id, CAST(NULL AS BIGINT) AS id, COUNT(*) AS records
FROM records WHERE id IS NULL GROUP BY export_id
UNION ALL
SELECT 'repeated', export_id, id, COUNT(*) FROM records WHERE id IS NOT NULL GROUP BY export_id, id HAVING COUNT(*) > 1
UNION ALL
SELECT 'other_account', CAST(NULL AS BIGINT), id, COUNT(DISTINCT account_id)
FROM records WHERE id IS NOT NULL GROUP BY id HAVING COUNT(DISTINCT account_id) > 1
