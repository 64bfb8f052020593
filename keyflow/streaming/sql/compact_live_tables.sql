-- The live tables of C, D and E's length totals: one row per store and live key.
WITH records AS (
  SELECT 'ktable-C-store' AS store, * FROM (SELECT partition, "offset", ts, key, value FROM input_c)
  UNION ALL SELECT 'ktable-D-store', * FROM (SELECT partition, "offset", ts, key, value FROM input_d)),
latest AS (
  SELECT store, key, value, epoch_us(ts) // 1000 AS ts_ms, "offset" FROM records WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store, key ORDER BY "offset" DESC, partition DESC) = 1)
SELECT * FROM latest WHERE value IS NOT NULL
UNION ALL
SELECT 'reducer-E-store', key, CAST((sum(coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0)) + 2147483648) % 4294967296 - 2147483648 AS VARCHAR),
       max(epoch_us(ts) // 1000), max("offset")
FROM (SELECT DISTINCT partition, "offset", ts, key, value FROM input_e) WHERE key IS NOT NULL
GROUP BY key
