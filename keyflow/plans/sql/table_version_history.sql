-- Versions of every key of tables C and D in log order, with the version that replaced each.
WITH r AS (
  SELECT 'input-c' AS topic, * FROM (SELECT DISTINCT * FROM input_c)
  UNION ALL SELECT 'input-d', * FROM (SELECT DISTINCT * FROM input_d))
SELECT topic, key, partition, "offset", value, epoch_us(ts) // 1000 AS ts_ms,
       lead("offset") OVER w AS next_offset,
       lead(epoch_us(ts) // 1000) OVER w AS next_ts_ms
FROM r WHERE key IS NOT NULL
WINDOW w AS (PARTITION BY topic, key ORDER BY "offset", partition)
