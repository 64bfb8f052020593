-- Last running total per key of stream E: the key's wrapped total as text.
WITH t AS (SELECT key, CAST((sum(coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0)) + 2147483648) % 4294967296 - 2147483648 AS INTEGER) AS total,
       max(epoch_us(ts) // 1000) AS ts_ms, max("offset") AS "offset"
FROM (SELECT DISTINCT * FROM input_e) WHERE key IS NOT NULL
GROUP BY key)
SELECT key, CAST(total AS VARCHAR) AS value, ts_ms, "offset" FROM t
