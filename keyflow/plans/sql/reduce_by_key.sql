-- Total trimmed length, records, latest time and offset per key of stream E.
SELECT key, CAST(sum(coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0)) AS BIGINT) AS total, count(*) AS records,
       max(epoch_us(ts) // 1000) AS ts_ms, max("offset") AS "offset"
FROM (SELECT DISTINCT * FROM input_e) WHERE key IS NOT NULL
GROUP BY key
