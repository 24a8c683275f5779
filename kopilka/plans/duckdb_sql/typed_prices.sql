-- Typed prices: one candle per (ticker, time), the largest response_id winning.
SELECT ticker, o, c, h, l, v, time, "interval"
FROM (
    SELECT r.response_id, r.ticker,
           TRY_CAST(json_extract_string(j.value, '$.o') AS DECIMAL(18, 6)) AS o,
           TRY_CAST(json_extract_string(j.value, '$.c') AS DECIMAL(18, 6)) AS c,
           TRY_CAST(json_extract_string(j.value, '$.h') AS DECIMAL(18, 6)) AS h,
           TRY_CAST(json_extract_string(j.value, '$.l') AS DECIMAL(18, 6)) AS l,
           TRY_CAST(json_extract_string(j.value, '$.v') AS BIGINT) AS v,
           TRY_CAST(json_extract_string(j.value, '$.time') AS TIMESTAMPTZ) AS time,
           json_extract_string(j.value, '$.interval') AS "interval"
    FROM candle_responses r, json_each(r.payload, '$.payload.candles') j
) k
WHERE time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY response_id DESC) = 1
