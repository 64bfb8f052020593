-- Current contents of table C: latest record per key by log position, live keys only.
SELECT key, value, ts_ms, "offset" FROM (
  SELECT key, value, epoch_us(ts) // 1000 AS ts_ms, "offset",
         row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM input_c WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
